"""Word tables of a whole corpus, and their frequent part for lookups inside tasks.

Text follows Zipf's law: a bounded number of frequent words covers nearly all
positions. Those words are sent to every task. All other words, however many,
find their entry through a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.llm.words import slices, split_words

# At most so many words are sent to every task.
FREQUENT_WORDS = 400_000


def _count_words(lower: bool):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower)
            times = np.bincount(words.codes, minlength=len(words.distinct))
            used = np.flatnonzero(times)
            yield pa.record_batch([words.distinct.take(pa.array(used)).cast(pa.string()), pa.array(times[used])], names=["word", "n"])

    return count


def word_counts(docs: DataFrame, lower: bool = False) -> DataFrame:
    """(word, n) of every word of column ``text``, between ASCII white space.

    Words are merged within each task first, so a common word is shuffled once per task.
    """
    return docs.select("text").mapInArrow(_count_words(lower), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent(table: DataFrame, count_col: str, limit: int = FREQUENT_WORDS) -> DataFrame:
    """The words of ``table`` with at least a certain count, such that they are at most ``limit``.

    The count is found from the numbers of words in steps of a quarter of a
    doubling, so no sort of the table is needed.
    """
    step = F.floor(4 * F.log2(F.col(count_col)))
    words, least = 0, None
    for row in sorted(table.filter(F.col(count_col) > 0).groupBy(step.alias("step")).count().collect(), reverse=True):
        words += row["count"]
        if words > limit:
            break
        least = row["step"]
    return table.filter(F.lit(False) if least is None else (F.col(count_col) > 0) & (step >= least))
