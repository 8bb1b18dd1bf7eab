"""Input table schemas for the named queries and streaming jobs."""

RATINGS = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT"
PAIRS = "user_id BIGINT, movie_id BIGINT"
FILE_LINES = "file_id BIGINT, line_no BIGINT, raw_line STRING"
BIT_LINES = "feed_id BIGINT, line_no BIGINT, raw_line STRING"
POST_LINES = "line_id BIGINT, raw_line STRING"
POSTS = (
    "post_id BIGINT, text STRING, extended_tweet STRUCT<full_text: STRING>, "
    "entities STRUCT<hashtags: ARRAY<STRUCT<text: STRING>>>"
)
TIMED_POSTS = f"{POSTS}, created_at TIMESTAMP"

TABLES = {
    "ratings": RATINGS,
    "heldout_pairs": PAIRS,
    "movie_tags": "user_id BIGINT, movie_id BIGINT, tag STRING, tagged_at BIGINT",
    "movie_links": "movie_a BIGINT, movie_b BIGINT, weight DOUBLE",
    "candidate_sets": "set_id BIGINT, movie_id BIGINT",
    "rating_lines": FILE_LINES,
    "tag_lines": FILE_LINES,
    "posts": POSTS,
    "post_lines": POST_LINES,
    "bit_lines": BIT_LINES,
    "bit_deliveries": f"{BIT_LINES}, delivery_no BIGINT",
    "post_deliveries": f"{POSTS}, delivery_no BIGINT",
    "tracked_terms": "term STRING",
}
