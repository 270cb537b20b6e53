"""Groups of documents whose shingle sets are alike, by an n-gram Jaccard join.

Candidates come from a rare-first prefix filter: every class of equal sets lists
its rarest shingles first, and two classes that link must share one of the first
few. Length and positional filters then drop the entries whose set sizes or
places rule out a link, and a suffix filter compares how two sets spread over
the hash range before they are compared in full. ``set_links`` follows the links
and splits the groups of common shingles.

Rarity is a count over all documents in buckets of hashes. It sets the order
only, so buckets that several shingles share cost no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.set_links import ENTRIES, Likeness, bucket, centre_rank, digest, element_counts, entry_batch, linked_groups
from paysift.llm.shingles import shingle_sets

#: Classes that share a shingle and are still compared pair by pair.
SMALL_GROUP = 32
#: Texts whose entries are in memory at a time.
LISTED_TEXTS = 1000


def prefixes(texts: DataFrame, like: Likeness) -> tuple[DataFrame, np.ndarray]:
    """The rarest shingles of each class as entries, and the counts of all; each task writes a class once."""
    found = element_counts(texts, like)
    counts = texts.sparkSession.sparkContext.broadcast(found)  # of fixed size

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in (b.slice(at, LISTED_TEXTS) for b in batches for at in range(0, b.num_rows, LISTED_TEXTS)):
            columns: dict[str, list] = {"token": [], "class": [], "rank": [], "size": []}
            for s in shingle_sets(batch.column(0), like.width):
                keep = len(s) - like.least_shared(len(s)) + 1
                # Smaller sets link to equal ones only.
                if not like.links(len(s), len(s), len(s) + 1) or (own := digest(s)) in seen:
                    continue
                seen.add(own)
                common = counts.value[bucket(s)]
                first = np.lexsort((s, common))[:keep]
                columns["token"].append(s[first].view(np.int64))
                columns["class"].append(own)
                columns["rank"].append(centre_rank(common[first].mean(), own))
                columns["size"].append(len(s))
            if columns["class"]:
                yield entry_batch(**columns)

    return texts.mapInArrow(entries, ENTRIES), found


def similar_groups(docs: DataFrame, like: Likeness, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``row``, ``n_shingles`` and ``component`` of every row, as ``set_links.linked_groups`` describes them."""
    return linked_groups(docs, like, lambda texts: prefixes(texts, like), SMALL_GROUP, key, text)


def without_near_duplicates(docs: DataFrame, like: Likeness, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document of each group: the one with the least key.

    Rows that repeat a key count as one document only if their texts are equal too, and then one of them stays.
    Rows without a key stay, once for each text.
    """
    digest = F.xxhash64(text)
    # Keys of merged tables can collide, so the text is part of what names a document.
    name = F.when(F.col(key).isNotNull(), F.struct(F.col(key).alias("key"), digest.alias("digest")))
    grouped = similar_groups(docs.select(name.alias("name"), F.col(text).alias("text")), like, "name", "text")
    dropped = grouped.where(F.col("component") != F.col("row.name")).select("row.name.key", "row.name.digest").distinct()
    named = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("key"), digest.alias("digest"))
    first = Window.partitionBy("key", "digest").orderBy("digest")
    kept = named.join(dropped, ["key", "digest"], "left_anti").select("row", F.row_number().over(first).alias("copy"))
    return kept.where("copy = 1").select("row.*")
