"""A Bloom filter expressed as a Spark predicate, for pre-filtering one side of a join at scan time.

Unlike a semi join, it needs no shuffle regardless of the key count, and negating it selects definite non-matches.
Its size is capped. Beyond about eight million keys the false positive rate rises, which affects only performance.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.sql import comma_join

MAX_WORDS = 2**21

_MIN_WORDS = 2**10
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5


def may_hold_key(keys: DataFrame, key: Sequence[str], expected_keys: int) -> Column:
    """Build a predicate that tests whether a row's ``key`` might be in ``keys``. The key column types must match.

    The false positive rate is about 1 in 200. Each key sets a few bits in one 64-bit word, so a lookup reads one word.
    """
    n_words = min(max(expected_keys // _KEYS_PER_WORD, _MIN_WORDS), MAX_WORDS)
    hashed = f"xxhash64({comma_join(*key)})"
    word_index = F.expr(f"int(shiftrightunsigned({hashed}, 32) % {n_words})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hashed}, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )
    )
    nonzero_words = (
        keys.groupBy(word_index.alias("place"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    # A scalar subquery sends the bitset to each task once and keeps it out of the query plan string.
    bitset = keys.sparkSession.createDataFrame(pa.table({"words": [words]})).scalar()
    return F.get(bitset, word_index).bitwiseAND(mask) == mask
