"""Rearrange texts so that a model learns to fill in their middle.

Texts are cut between tokens (a word with the white space before it).  To cut
after the k-th token without making a list of tokens, the bytes of many texts
are classed by whether they start a character and whether they close a token,
and the classes are kept in a wavelet matrix.  Its rank queries count the bytes of
a class before any place: the two closing classes together give tokens, the two
starting ones characters.  Bisection on these ranks finds both cuts of every text
at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.storage import read_corpus
from caseflow.llm.symbols import segments
from caseflow.session import ship_package

MARKS = ("<P>", "<S>", "<M>")
SEED = 42
RATE = 50
SUFFIX_FIRST = 80
# Classes of bytes: 1 is set where a byte continues a character, 2 where it closes a token.
CONTINUES, CLOSES = 1, 2
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


class WaveletMatrix:
    """Counts of each class before any place of a sequence of small numbers.

    Each level holds one bit of every number, highest first, with the numbers
    that had a 0 on the level above moved before those that had a 1.
    """

    def __init__(self, classes: np.ndarray, bits: int):
        self.levels = []
        for level in reversed(range(bits)):
            ones = (classes >> level) & 1
            packed = np.zeros(len(ones) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: -(-len(ones) // 8)] = np.packbits(ones.astype(bool), bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((packed, before, len(ones) - int(before[-1])))
            classes = np.concatenate([classes[ones == 0], classes[ones == 1]])

    def rank(self, value: int, end: np.ndarray) -> np.ndarray:
        """How many of the first ``end`` numbers equal ``value``."""
        low, high = np.zeros(1, np.int64), np.asarray(end, np.int64)
        for k, (packed, before, zeros) in enumerate(self.levels):
            ones = [before[at >> 6] + np.bitwise_count(packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))) for at in (low, high)]
            if value >> (len(self.levels) - 1 - k) & 1:
                low, high = zeros + ones[0], zeros + ones[1]
            else:
                low, high = low - ones[0], high - ones[1]
        return high - low


def classify(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The class of each byte of several texts laid end to end."""
    blank = _BLANK[data]
    closes = np.ones(len(data), bool)
    # a word closes before white space; white space itself only at the end of its text
    closes[:-1] = ~blank[:-1] & blank[1:]
    ends = bounds[1:][np.diff(bounds) > 0]
    closes[ends - 1] = True
    return ((data & 0xC0) == 0x80).astype(np.uint8) * CONTINUES + closes.astype(np.uint8) * CLOSES


def find_cuts(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each text, and characters before each of its cuts.

    ``draws`` has a row of random numbers per text; each, modulo one more than
    the tokens, is the number of tokens before a cut.
    """
    matrix = WaveletMatrix(classify(data, bounds), 2)

    def tokens(end: np.ndarray) -> np.ndarray:
        return matrix.rank(CLOSES, end) + matrix.rank(CLOSES | CONTINUES, end)

    def characters(end: np.ndarray) -> np.ndarray:
        return matrix.rank(0, end) + matrix.rank(CLOSES, end)

    start = tokens(bounds[:-1])
    n = tokens(bounds[1:]) - start
    wanted = start[:, None] + np.sort(draws % (n[:, None] + 1), axis=1)
    # the first place with that many tokens before it
    low, high = (np.repeat(edge[:, None], draws.shape[1], axis=1) for edge in (bounds[:-1], bounds[1:]))
    while (low < high).any():
        middle = (low + high) // 2
        enough = tokens(middle) >= wanted
        low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
    return n, characters(low) - characters(bounds[:-1])[:, None]


def token_cuts(text: Column, first: Column, second: Column) -> Column:
    """Struct of n (tokens), low and high (characters before the two cuts)."""

    @F.arrow_udf("struct<n: long, low: long, high: long>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *draws in batches:
            draws = np.column_stack([d.to_numpy(zero_copy_only=False) for d in draws])
            n, cuts = np.zeros(len(texts), np.int64), np.zeros((len(texts), 2), np.int64)
            for at, data, bounds in segments(texts):
                own = slice(at, at + len(bounds) - 1)
                n[own], cuts[own] = find_cuts(data, bounds, draws[own])
            yield pa.StructArray.from_arrays([pa.array(n), pa.array(cuts[:, 0]), pa.array(cuts[:, 1])], names=["n", "low", "high"])

    return cut(text, first, second)


def fill_in_middle(docs: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Cut ``rate`` percent of the texts in three and move the middle to the end.

    Takes doc_id and text; other columns are ignored.  Returns doc_id, n (tokens),
    form, prefix_chars, middle_chars and output.  Of the texts that are cut,
    ``suffix_first`` percent get form ``spm`` (suffix, prefix, middle), the others
    ``psm``; all else is ``plain`` and stays as it is: empty texts and those that
    hold one of the marks, too.  Chance comes from a digest of ``seed`` and doc_id,
    so a rerun gives the same output, and rows with equal ids (or none) are
    drawn alike.  A NULL text is an empty one.  A very long text needs some 20
    times its size in a task's memory while it is cut.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    drawn = docs.select("doc_id", text.alias("text"), digest.alias("digest")).select("doc_id", "text", *draws)
    cut = drawn.withColumn("cuts", token_cuts(F.col("text"), F.col("h1"), F.col("h2")))
    marked = F.col("text").rlike("|".join(MARKS))
    form = F.when((F.col("text") == "") | marked | (F.col("h3") % 100 >= rate), "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    low, high = F.col("cuts.low").cast("int"), F.col("cuts.high").cast("int")
    parts = cut.select(
        "doc_id", "cuts.n", form.alias("form"), "text", "cuts.low", (high - low).cast("long").alias("between"),
        F.substring("text", F.lit(1), low).alias("prefix"),
        F.substring("text", low + 1, high - low).alias("middle"),
        F.substring("text", high + 1, F.length("text")).alias("suffix"),
    )
    p, s, m = (F.lit(x) for x in MARKS)
    output = (
        F.when(F.col("form") == "psm", F.concat(p, "prefix", s, "suffix", m, "middle"))
        .when(F.col("form") == "spm", F.concat(s, "suffix", p, "prefix", m, "middle"))
        .otherwise(F.col("text"))
    )
    cut_up = F.col("form") != "plain"
    return parts.select("doc_id", "n", "form", F.when(cut_up, F.col("low")).alias("prefix_chars"), F.when(cut_up, F.col("between")).alias("middle_chars"), output.alias("output"))


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output from."""
    parts = F.split(output, "|".join(MARKS), -1)
    whole = F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
    return whole.when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))).otherwise(output)


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form and cuts, with digests of its output and of the text rebuilt from it."""
    made = fill_in_middle(read_corpus(spark, folder, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
