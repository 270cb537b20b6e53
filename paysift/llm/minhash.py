"""Groups of near-duplicate documents by MinHash with banding.

The share of equal minhashes of two sets estimates their Jaccard similarity. A
short key joins several of them, so that mostly similar sets meet in its table,
and a number of tables makes it sure that similar ones do. Long enough keys keep
sets apart that share no more than a common passage; otherwise the meetings
would grow with the square of the corpus.

All classes of sets that meet in a table are candidates. ``set_links`` compares
them on their full sets and follows the links, large tables included.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paysift.llm.set_links import ENTRIES, Likeness, bucket, centre_rank, digest, element_counts, entry_batch, linked_groups
from paysift.llm.shingles import mix, shingle_sets

#: Minhashes in a short key.
SHORT_KEY = 6
#: Chance that two sets at the threshold meet in no table.
MISSED = 1e-4
#: Classes that meet in a table and are still compared pair by pair.
SMALL_GROUP = 32
#: Texts whose entries are in memory at a time.
LISTED_TEXTS = 1000
#: Elements that are hashed at a time; their hashes fit a core's cache.
HASHED = 1 << 9


def short_keys(like: Likeness) -> int:
    """Short keys, one for each table, that a set needs, so that at most ``MISSED`` of the pairs at the threshold are lost."""
    equal = (like.numerator / like.denominator) ** SHORT_KEY
    return math.ceil(math.log(MISSED) / math.log(1 - equal))


def minhashes(s: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least hash of a set under each factor."""
    short = (s >> np.uint64(32)).astype(np.uint32)
    return np.min([(factors[:, None] * short[at : at + HASHED]).min(1) for at in range(0, len(s), HASHED)], axis=0)


def hash_factors(keys: int) -> np.ndarray:
    """Odd numbers, one for each minhash of ``keys`` short keys."""
    return mix(np.arange(1, keys * SHORT_KEY + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def table_keys(least: np.ndarray, keys: int) -> np.ndarray:
    """From a row of minhashes for each set, a row with its keys in all tables."""
    short = least.reshape(-1, keys, SHORT_KEY).astype(np.uint64)
    key = np.tile(np.arange(keys, dtype=np.uint64), (len(short), 1))
    for i in range(SHORT_KEY):
        key = mix(key + short[..., i] * np.uint64(3))
    return key


def meetings(texts: DataFrame, like: Likeness) -> tuple[DataFrame, np.ndarray]:
    """The table keys of each class of equal sets as entries, and the counts of all shingles; each task writes a class once."""
    keys = short_keys(like)
    factors = hash_factors(keys)
    found = element_counts(texts, like)
    counts = texts.sparkSession.sparkContext.broadcast(found)  # of fixed size

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in (b.slice(at, LISTED_TEXTS) for b in batches for at in range(0, b.num_rows, LISTED_TEXTS)):
            columns: dict[str, list] = {"class": [], "rank": [], "size": []}
            least: list[np.ndarray] = []
            for s in shingle_sets(batch.column(0), like.width):
                # Smaller sets link to equal ones only.
                if not like.links(len(s), len(s), len(s) + 1) or (own := digest(s)) in seen:
                    continue
                seen.add(own)
                least.append(minhashes(s, factors))
                columns["class"].append(own)
                columns["rank"].append(centre_rank(counts.value[bucket(s)].mean(), own))
                columns["size"].append(len(s))
            if columns["class"]:
                # The keys of a set come in no order that could rule out a partner.
                rows = entry_batch(token=list(table_keys(np.array(least), keys).view(np.int64)), **columns)
                yield rows.set_column(rows.schema.get_field_index("place"), "place", pa.array(np.zeros(rows.num_rows, np.int32)))

    return texts.mapInArrow(entries, ENTRIES), found


def near_duplicates(docs: DataFrame, like: Likeness, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``row`` (the columns of ``docs`` but the text), ``n_shingles`` and ``component`` of every row.

    Nulls, empty texts and repeated rows are treated as ``set_links.linked_groups`` describes.
    """
    return linked_groups(docs, like, lambda texts: meetings(texts, like), SMALL_GROUP, key, text)
