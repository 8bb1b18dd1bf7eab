"""Small synthetic test corpora, including intentionally malformed text."""

import os
import random

from pyspark.sql import functions as F

from tests.helpers import make_df

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "  Two   spaced\n\nlines \n <|endoftext|> end.<|endoftext|>'s  ",
    "They're sure we'll've DONE it's 12345 times!!'s",
    "Ärger, déjà vu, été, İstanbul, ΟΔΟΣ, ǅ, ß, ﬁ, Ⅷ, ㍿, ｶﾞｷﾞ, ạ̇",
    "no break  em　 wide\u0085 next  line",
    "日本語のテキスト 한국어 한 русский текст",
    "🎮 👩‍👩‍👧 \x00 \x1c\x7f � ▁ lower▁block <s> </s> <unk> <0x41>",
]
CONFLICTING_COLUMNS = [
    "score",
    "shard",
    "row",
    "turn",
    "source",
    "label",
    "n_tokens",
    "a.b c",
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_text(seed, n_words, vocab_size=5_000):
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def make_fuzz_texts(seed, n_texts):
    """Generate random strings from edge-case characters and fragments."""
    rng = random.Random(seed)
    fragments = (
        sorted(set("".join(EDGE_CASE_TEXTS[1:])))
        + [" "] * 20
        + ["\n", "'", "́", "̖"] * 4
    )
    fragments += [
        "'re",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        "ing",
        " the",
        "tion",
        "I",
        "aaaa",
    ]
    syllables = [
        *"un in ter nation al ly aa Th E É ß ÿ ö при Ж ё".split(),
        " ",
        " ",
        ",",
        "\n",
    ]
    return [
        "".join(
            rng.choices(syllables if i % 3 == 0 else fragments, k=rng.randrange(1, 25))
        )
        for i in range(n_texts)
    ]


def make_documents_df(spark, rows):
    """Build a ``doc_id, text`` DataFrame with extra columns that collide with operator columns."""
    docs = make_df(spark, list(rows), "doc_id BIGINT, text STRING")
    return docs.select(
        "*", *(F.lit("kept").alias(name) for name in CONFLICTING_COLUMNS)
    )
