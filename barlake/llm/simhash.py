"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    lpad,
    min_by,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from barlake.llm.batches import apply_text_udf
from barlake.llm.frames import document_key, pack_row, unpack_row
from barlake.llm.hamming_trie import KEYS_PER_PAIR, find_spanning_edges
from barlake.operators.components import find_component_roots
from barlake.operators.skew import broadcast_or_salted_join
from barlake.workspace import stage_table

_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed long.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces; a shorter text is a single
    shingle. A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates. Null texts
    and texts without words hash to zero.
    """

    def compute_fingerprints(texts: list[bytes]) -> list[np.ndarray]:
        return [
            np.frombuffer(
                b"".join(_compute_simhash(text, shingle_words) for text in texts), "<i8"
            )
        ]

    return apply_text_udf(compute_fingerprints, "value long", text)["value"]


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    keys_per_pair: int = KEYS_PER_PAIR,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``group_size`` for every row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and ``component_id`` is
    the smallest id in the connected component. Texts without words share fingerprint zero and so form one group.
    Duplicate rows are each returned and counted. Rows with a null id are included, but ``component_id`` is null only
    if every id in the group is null. Texts are read once and never shuffled, and fingerprints are deduplicated before
    the search.
    """
    members = _assign_groups(documents, shingle_words, max_distance, keys_per_pair)
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return members.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "group_size"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` group: the one with the smallest id, nulls last.

    Ties between rows with that id are broken deterministically by row content.
    """
    members = _assign_groups(
        documents, shingle_words, max_distance, KEYS_PER_PAIR
    ).filter(col("group_size") > 1)
    is_leader = struct("owner", "version") == col("leader")
    leader_counts = stage_table(
        members.groupBy("owner", "version").agg(count_if(is_leader).alias("leading")),
        "verdicts",
    )
    joined = broadcast_or_salted_join(
        pack_row(documents, **document_key()),
        leader_counts,
        ["owner", "version"],
        spread_by=["owner"],
    )
    deduplicated = joined.filter(coalesce("leading", lit(1)) == 1).select("row")
    if not leader_counts.filter(col("leading") > 1).isEmpty():
        tied_leaders = joined.filter(col("leading") > 1).groupBy("owner", "version")
        deduplicated = deduplicated.union(
            tied_leaders.agg(min_by("row", to_json("row")).alias("row")).select("row")
        )
    return unpack_row(deduplicated)


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, keys_per_pair: int
) -> DataFrame:
    """Return each row's id, key and fingerprint, with its group's minimum id, minimum key (``leader``) and size."""
    key_columns = [column.alias(name) for name, column in document_key().items()]
    fingerprints = stage_table(
        documents.select(
            "doc_id",
            *key_columns,
            fingerprint("text", shingle_words).alias("fingerprint")
        ),
        "prints",
    )
    aggregations = [F.min("doc_id"), F.min(struct("owner", "version")), count("*")]
    fingerprint_stats = stage_table(
        fingerprints.groupBy("fingerprint")
        .agg(*aggregations)
        .toDF("fingerprint", "least", "first", "n"),
        "classes",
    )

    roots = find_component_roots(
        find_spanning_edges(
            fingerprint_stats.select("fingerprint"), max_distance, keys_per_pair
        )
    )
    roots = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    duplicates = fingerprint_stats.join(roots, "fingerprint", "left").filter(
        col("root").isNotNull() | (col("n") > 1)
    )
    duplicates = stage_table(
        duplicates.withColumn("root", coalesce("root", "fingerprint")), "shared"
    )
    group_stats = duplicates.groupBy("root").agg(
        F.min("least").alias("component_id"),
        F.min("first").alias("leader"),
        F.sum("n").alias("group_size"),
    )
    group_lookup = broadcast_or_salted_join(
        duplicates.select("fingerprint", "root"),
        stage_table(group_stats, "groups"),
        ["root"],
    ).drop("root")
    return broadcast_or_salted_join(
        fingerprints, stage_table(group_lookup, "grouped"), ["fingerprint"]
    ).withColumns(
        {
            "component_id": coalesce("component_id", "doc_id"),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    # bytes.lower() and bytes.split() only handle ASCII, which is the intended behaviour here.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[words[offset:] for offset in range(min(shingle_words, len(words)))],
            strict=False
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()
