"""Matching keywords with jobs: nearest titles by edit distance, substring hits and the most relevant jobs.

Keywords and titles are cut into blocks by a hash, and every two blocks meet in a task. It keeps only what can
reach the result (its best ``n`` titles per keyword, or the actual substring hits), so the shuffle carries a few
rows per keyword and block. No list of keywords or titles passes through the driver.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.operators.tasks import ship_by_value

# Most keywords and texts, on average, in a block.
KEYWORD_BLOCK = 20_000
TEXT_BLOCK = 50_000
# Job descriptions are long, so fewer of them make a block.
DESCRIPTION_BLOCK = 5_000

# The task functions below are sent to the Python workers by value, so the
# workers need no installed copy of this package.
ship_by_value(sys.modules[__name__])


def code_point_matrix(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as a padded matrix of Unicode code points (-1 pads) and their lengths."""
    arrays = [np.frombuffer(t.encode("utf-32-le"), dtype=np.uint32).astype(np.int64) for t in texts]
    lengths = np.array([len(a) for a in arrays], dtype=np.int64)
    width = int(lengths.max()) if len(arrays) else 0
    matrix = np.full((len(arrays), width), -1, dtype=np.int64)
    for row, a in enumerate(arrays):
        matrix[row, : len(a)] = a
    return matrix, lengths


def levenshtein_many(word: str, matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Levenshtein distances, in code points, from ``word`` to every row of ``matrix``.

    Dynamic programming over the word's characters, vectorized over all texts;
    padding never equals a character, and each text's distance is read at its
    own length.
    """
    n, width = matrix.shape
    chars = [ord(c) for c in word]
    prev = np.broadcast_to(np.arange(width + 1, dtype=np.int64), (n, width + 1)).copy()
    for i, ch in enumerate(chars, start=1):
        cur = np.empty_like(prev)
        cur[:, 0] = i
        cost = (matrix != ch).astype(np.int64)
        diag_or_up = np.minimum(prev[:, :-1] + cost, prev[:, 1:] + 1)
        for j in range(1, width + 1):
            cur[:, j] = np.minimum(diag_or_up[:, j - 1], cur[:, j - 1] + 1)
        prev = cur
    return prev[np.arange(n), lengths]


def in_blocks(keywords: DataFrame, texts: DataFrame, task: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str, text_block: int = TEXT_BLOCK) -> DataFrame:
    """What ``task`` finds for every block of distinct ``keywords (keyword)`` with every block of ``texts``."""
    blocks = lambda df, size: max(1, -(-df.count() // size))
    n_words, n_texts = blocks(keywords, KEYWORD_BLOCK), blocks(texts, text_block)
    own = lambda df, n: F.pmod(F.xxhash64(*df.columns), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = keywords.withColumn("word_block", own(keywords, n_words)).withColumn("text_block", every(n_texts))
    right = texts.withColumn("text_block", own(texts, n_texts)).withColumn("word_block", every(n_words))
    meet = ["word_block", "text_block"]
    return left.groupBy(*meet).cogroup(right.groupBy(*meet)).applyInPandas(task, schema)


def character_masks(texts: list[str]) -> np.ndarray:
    """A bit for each character of a text, by its remainder of 64."""
    return np.array([sum({1 << (ord(c) & 63) for c in t}) for t in texts], np.uint64)


def least_distances(word: str, masks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Bounds that no edit distance from ``word`` falls below: each edit mends one length and one missing character."""
    mask = character_masks([word])[0]
    missing, extra = np.bitwise_count(mask & ~masks), np.bitwise_count(masks & ~mask)
    return np.maximum(np.maximum(missing, extra).astype(np.int64), np.abs(lengths - len(word)))


def nearest_in(word: str, titles: list[str], matrix: np.ndarray, lengths: np.ndarray, masks: np.ndarray, n: int) -> tuple[list[tuple[int, str]], int]:
    """The ``n`` nearest titles as ``(distance, title)``, ties by title, and how many titles were compared in full.

    The titles with the lowest bounds are compared first. Of the others, those can't be among the nearest whose bound lies above
    the n-th distance found.
    """
    bounds = least_distances(word, masks, lengths)
    first = np.flatnonzero(bounds <= np.partition(bounds, n - 1)[n - 1]) if len(titles) > n else np.arange(len(titles))
    found = levenshtein_many(word, matrix[first, : lengths[first].max()], lengths[first])
    worst = np.partition(found, n - 1)[n - 1] if len(first) >= n else np.inf
    rest = np.flatnonzero((bounds > bounds[first].max()) & (bounds <= worst))
    if len(rest):
        found = np.concatenate([found, levenshtein_many(word, matrix[rest, : lengths[rest].max()], lengths[rest])])
    places = np.concatenate([first, rest])
    cut = np.partition(found, n - 1)[n - 1] if len(found) > n else np.inf
    return sorted((int(found[i]), titles[places[i]]) for i in np.flatnonzero(found <= cut))[:n], len(places)


def nearest_titles(keywords: DataFrame, titles: DataFrame, n: int = 5) -> DataFrame:
    """Per keyword, the ``n`` titles of smallest edit distance, ties by title.

    ``keywords`` has a ``keyword`` column and ``titles`` a ``job_name`` column;
    both are made distinct. Distances count Unicode code points and are
    case-sensitive; there is no distance limit, so every keyword gets
    ``min(n, titles)`` rows, ranked 1 to ``n``.
    """

    def nearest(words: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        names, rows = block["title"].tolist(), []
        if names:
            matrix, lengths = code_point_matrix(names)
            masks = character_masks(names)
            for word in words["keyword"]:
                rows += [(word, title, d) for d, title in nearest_in(word, names, matrix, lengths, masks, n)[0]]
        return pd.DataFrame(rows, columns=["keyword", "job_name", "distance"])

    words = keywords.select("keyword").where(F.col("keyword").isNotNull()).distinct()
    distinct_titles = titles.select(F.col("job_name").alias("title")).where(F.col("title").isNotNull()).distinct()
    local = in_blocks(words, distinct_titles, nearest, "keyword string, job_name string, distance int")
    w = Window.partitionBy("keyword").orderBy("distance", "job_name")
    return local.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def word_search(words: list[str]) -> Callable[[str], set[str]]:
    """A function that finds which of ``words`` occur in a text, in one pass over it where an automaton is installed."""
    if not words:
        return lambda text: set()
    try:
        import ahocorasick
    except ImportError:
        return lambda text: {w for w in words if w in text}
    automaton = ahocorasick.Automaton()
    for w in words:
        automaton.add_word(w, w)
    automaton.make_automaton()
    return lambda text: {w for _, w in automaton.iter(text)}


def substring_hits(keywords: DataFrame, texts: DataFrame) -> DataFrame:
    """Distinct (keyword, key) pairs where the keyword occurs in the text of that key.

    ``keywords`` has ``keyword``; ``texts`` has ``key`` and ``text``. Matching is
    exact and case-sensitive (fold both sides first). Each distinct text is searched once for every block of keywords.
    """

    def hits(words: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        search = word_search(words["keyword"].tolist())
        rows = [(w, text) for text in block["text"] for w in search(text)]
        return pd.DataFrame(rows, columns=["keyword", "text"])

    words = keywords.select("keyword").where(F.col("keyword").isNotNull() & (F.col("keyword") != "")).distinct()
    rows = texts.select("key", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return in_blocks(words, rows.select("text").distinct(), hits, "keyword string, text string").join(rows, "text").select("keyword", "key").distinct()


# How fast further occurrences of a keyword count less, and how much long descriptions lose.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def relevance(occurrences: int, length: int, mean_length: float) -> float:
    """How much a text is about a keyword: rises with its occurrences up to a limit, and falls with the text's length."""
    if not occurrences:
        return 0.0
    return (SATURATION + 1) * occurrences / (occurrences + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * length / mean_length))


def most_relevant_jobs(keywords: DataFrame, jobs: DataFrame, n: int = 10) -> DataFrame:
    """Per keyword, the ``n`` most relevant jobs with the keyword in their title or description.

    ``keywords (keyword)`` are lower-cased. Jobs with the keyword in the title come first, then those with the greatest
    ``relevance`` of the description, ties by URL, title and id. Tags in descriptions are read as spaces. Each block of jobs passes on
    ``n`` jobs per keyword at most. Null titles and descriptions are empty; a keyword without any match has no row.
    """
    text = lambda c: F.lower(F.coalesce(F.col(c), F.lit("")))
    prepared = jobs.select(
        "job_id", "job_name", "origin_url", text("job_name").alias("title"),
        F.regexp_replace(text("job_desc"), "<[^>]*>", " ").alias("description"),
    ).checkpoint()
    mean_length = prepared.agg(F.avg(F.length("description"))).first()[0] or 1.0

    def best(words: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        search, found = word_search(words["keyword"].tolist()), {}
        for job in block.itertuples(index=False):
            for w in search(job.title) | search(job.description):
                score = relevance(job.description.count(w), len(job.description), mean_length)
                order = (w not in job.title, -score, job.origin_url or "", job.job_name or "", job.job_id)
                found.setdefault(w, []).append((order, (w, job.job_id, job.job_name, job.origin_url, w in job.title, score)))
        rows = [row for hits in found.values() for _, row in heapq.nsmallest(n, hits, key=lambda hit: hit[0])]
        return pd.DataFrame(rows, columns=["keyword", "job_id", "job_name", "origin_url", "in_title", "score"])

    schema = "keyword string, job_id string, job_name string, origin_url string, in_title boolean, score double"
    words = keywords.select("keyword").where("keyword <> ''").distinct()
    order = Window.partitionBy("keyword").orderBy(F.desc("in_title"), F.desc("score"), "origin_url", "job_name", "job_id")
    ranked = in_blocks(words, prepared, best, schema, DESCRIPTION_BLOCK).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("keyword", F.col("rank").cast("int"), "job_id", "job_name", "origin_url", "in_title", "score")
