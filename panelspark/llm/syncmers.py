"""Document fingerprints from closed syncmers (Edgar, 2021), using only built-in Spark functions.

A k-mer, here `k` bytes of UTF-8, is a closed syncmer if its smallest s-mer (substring of `s` bytes) is its first or
last. This depends only on the k-mer, so a passage has the same anchors at any position, and every window of
`2k - s` bytes contains one. The first k-mer of a text, or the whole text if shorter, is also an anchor. Null is treated
as empty, so every text has a fingerprint, and identical texts have identical fingerprints.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import evaluate_once, alias_columns
from panelspark.llm.expressions import let
from panelspark.operators.joins import salted_join

KMER_BYTES = 20
SMER_BYTES = 5


def extract_anchors(
    docs: DataFrame, text_col: str = "text", k: int = KMER_BYTES, s: int = SMER_BYTES
) -> DataFrame:
    """Return one row per anchor in each full text, with its zero-based byte `position` and the `hash` of its k-mer.

    S-mers are compared by hash, and ties go to the first or last s-mer. Columns other than `text_col` are passed
    through, except that existing `position` and `hash` columns are replaced.
    """
    if not 0 < s < k:
        raise ValueError("s must lie between 0 and k")
    utf8, position = F.col("utf8"), F.col("position")

    def hash_at(offset: int, length: int) -> Column:
        return F.hash(F.substring(utf8, position + (offset + 1), length))

    passthrough_cols = [
        name for name in docs.columns if name not in (text_col, "position", "hash")
    ]
    temp_cols = [f"carried_{index}" for index in range(len(passthrough_cols))]
    text = F.coalesce(text_col, F.lit("")).cast("binary")
    kmers = docs.select(*map(_quoted_column, passthrough_cols), text).toDF(
        *temp_cols, "utf8"
    )
    kmers = kmers.withColumn(
        "position",
        F.explode(F.sequence(F.lit(0), F.greatest(F.length(utf8) - k, F.lit(0)))),
    )
    kmers = kmers.select(
        "*", evaluate_once(edge=F.least(hash_at(0, s), hash_at(k - s, s)))
    )

    # The AND chain short-circuits at the first smaller s-mer, evaluating about four hashes on average.
    is_closed = F.lit(True)
    for offset in range(1, k - s):
        is_closed &= F.col("edge") <= hash_at(offset, s)
    anchors = kmers.filter((position == 0) | is_closed)
    return anchors.select(*temp_cols, position, hash_at(0, k)).toDF(
        *passthrough_cols, "position", "hash"
    )


def compute_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    k: int = KMER_BYTES,
    s: int = SMER_BYTES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each document's `keys` and `fingerprint`: its distinct anchor hashes in ascending order.

    Rows with equal keys, including null keys, form one document, so duplicate rows have no effect. The `carry` columns
    are taken from the row that sorts first by them. Other columns are ignored, and empty input returns no rows.
    """
    carry_struct = F.struct(F.lit(0), *carry).alias("fingerprint")
    anchors = extract_anchors(
        docs.select(*keys, text_col, carry_struct), text_col, k, s
    )
    # Attach the `carry` columns to the first anchor only, to keep the remaining rows small.
    anchors = anchors.withColumn(
        "fingerprint", F.when(F.col("position") == 0, F.col("fingerprint"))
    )
    distinct_hashes = F.sort_array(F.array_distinct(F.collect_list("hash")))
    carry_aggs = (F.min("fingerprint")[name].alias(name) for name in carry)
    return anchors.groupBy(*keys).agg(*carry_aggs, distinct_hashes.alias("fingerprint"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1."""
    return let(
        F.size(F.array_intersect(left, right)),
        lambda n_shared: n_shared / (F.size(left) + F.size(right) - n_shared),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as a comma-separated string of decimal hashes."""
    return F.array_join(fingerprint.cast("array<string>"), ",")


def find_positional_matches(
    anchors: DataFrame, pairs: DataFrame, k: int = KMER_BYTES, min_anchors: int = 3
) -> DataFrame:
    """Find the matching spans of each document pair (`left_id`, `right_id`), given `extract_anchors` rows by `doc_id`.

    Shared anchors with the same `shift` (right position minus left position) form one alignment. Each alignment with at
    least `min_anchors` yields a row with its anchor count and the left document's byte range, `left_start` to
    `left_end`. Anchors that repeat within a document have an ambiguous position and are excluded.

    Pairs are deduplicated, and those with a null or unknown id are dropped. One document may appear in most pairs, so
    salted joins attach the two anchor lists to handle the skew, and the lists are merged within each row.
    """
    positions = anchors.groupBy("doc_id", "hash").agg(
        *alias_columns(first=F.min("position"), last=F.max("position"))
    )
    unique_by_doc = positions.filter(F.col("first") == F.col("last")).groupBy("doc_id")
    anchor_lists = unique_by_doc.agg(
        F.collect_list(F.struct("hash", F.col("first").alias("position")))
    )
    doc_pairs = pairs.select("left_id", "right_id").distinct()
    doc_pairs = salted_join(
        doc_pairs, anchor_lists.toDF("left_id", "left"), "left_id", spread_by="right_id"
    )
    doc_pairs = salted_join(
        doc_pairs,
        anchor_lists.toDF("right_id", "right"),
        "right_id",
        spread_by="left_id",
    )
    matches = doc_pairs.select(
        "left_id", "right_id", F.inline(_shared_anchors(F.col("left"), F.col("right")))
    )
    alignments = matches.groupBy(
        "left_id", "right_id", (F.col("right") - F.col("left")).alias("shift")
    ).agg(
        *alias_columns(
            n_anchors=F.count("*"), left_start=F.min("left"), left_end=F.max("left") + k
        )
    )
    return alignments.filter(F.col("n_anchors") >= min_anchors)


def _shared_anchors(left: Column, right: Column) -> Column:
    """Return the `left` and `right` position of each hash in both lists, by sorting and comparing adjacent entries."""

    def tag_with_side(anchors: Column, side: int) -> Column:
        return F.transform(
            anchors,
            lambda a: F.struct(
                *alias_columns(hash=a["hash"], side=F.lit(side), at=a["position"])
            ),
        )

    def match_adjacent(anchor: Column, next_anchor: Column) -> Column:
        return F.when(
            anchor["hash"] == next_anchor["hash"],
            F.struct(*alias_columns(left=anchor["at"], right=next_anchor["at"])),
        )

    merged = F.sort_array(F.concat(tag_with_side(left, 0), tag_with_side(right, 1)))
    return let(
        merged,
        lambda arr: F.array_compact(
            F.zip_with(arr, F.slice(arr, 2, F.size(arr)), match_adjacent)
        ),
    )


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
