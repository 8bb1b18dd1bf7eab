"""Rating prediction and evaluation.

``training`` has one ``user_id, movie_id, rating`` row per pair, and ``pairs`` has the distinct
``user_id, movie_id`` pairs to predict. Both are read more than once, so pass materialised tables.
"""
