"""Pack documents into fixed-length training sequences with little padding.

A document is split into chunks only if it is longer than a sequence. Packing is solved as a
cutting-stock problem over the histogram of chunk lengths, and each chunk is assigned a slot by its
rank among chunks of the same length. Only the histogram is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordloom.llm.batches import map_rows
from recordloom.llm.corpus import read_corpus_table, get_column_type, sanitized_text
from recordloom.llm.cutting_stock import CuttingPlan, solve_cutting_stock
from recordloom.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer, pack_ids
from recordloom.sources.tables import create_small_dataframe
from recordloom.workspace import stage_and_count

# Target bucket size for ranking chunks; grows to the square root of the total for large inputs.
_PIECES_PER_BUCKET = 256
_PLACEMENT_SCHEMA = (
    "place_length long, first_rank long, end_rank long, first_sequence long, first_offset long, "
    "per_sequence long"
)


def chunk_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 1024,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split into chunks of up to ``capacity``.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``ids``
    (binary, little-endian 32-bit) and ``doc_tokens``. A null or empty text yields only
    ``eos_token_id``. Rows with null or duplicate ids are processed normally. Long texts are never
    truncated, other columns are ignored, and empty input gives empty output.
    """
    make_encoder = tokenizer.for_tasks(documents.sparkSession)
    eos = pack_ids([eos_token_id])
    bytes_per_token = TOKEN_ID_DTYPE.itemsize

    def tokenize_and_chunk(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = make_encoder()
        for doc_id, text in rows:
            ids = encode(text) + eos
            n_tokens = len(ids) // bytes_per_token
            for start in range(0, n_tokens, capacity):
                chunk = ids[
                    start * bytes_per_token : (start + capacity) * bytes_per_token
                ]
                yield doc_id, start, len(chunk) // bytes_per_token, chunk, n_tokens

    columns = "start long, length long, ids binary, doc_tokens long"
    schema = f"doc_id {get_column_type(documents, 'doc_id')}, {columns}"
    return map_rows(
        documents.select("doc_id", sanitized_text()), tokenize_and_chunk, schema
    )


def pack_pieces(
    chunks: DataFrame, capacity: int = 1024, tolerance: float = 1e-4
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on its ``length``.

    Sequences are numbered from 0 and filled from offset 0, both without gaps. Duplicate rows each
    get their own slot, ties in length are broken by a row hash, and empty input gives empty output.
    Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. Raises
    ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    chunks = chunks.drop("sequence_id", "offset")
    # Hash the entire row to distribute and order the chunks, even when many share an id.
    row_hash = F.xxhash64(F.struct("*").cast("string")).alias("mark")
    chunks, n_chunks = stage_and_count(
        chunks.select("length", row_hash, F.struct("*").alias("piece"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    lengths, counts = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    plan = solve_cutting_stock(lengths, counts, capacity, tolerance)

    # At most three patterns per length, each with a few dozen lengths, so the broadcast is bounded.
    placements = create_small_dataframe(
        chunks.sparkSession, _iter_placements(plan, lengths), _PLACEMENT_SCHEMA
    )
    join_condition = F.expr(
        "length = place_length AND rank >= first_rank AND rank < end_rank"
    )
    packed = _rank_within_length(chunks, n_chunks).join(
        F.broadcast(placements), join_condition
    )
    return packed.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with ``ids`` and ``doc_ids``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(chunks)
    doc_ids = F.col("pieces.doc_id")
    return sequences.select("sequence_id", ids.alias("ids"), doc_ids.alias("doc_ids"))


def build_packing_report(documents: DataFrame) -> DataFrame:
    """Return each chunk's position in 1,024-token sequences, with a checksum in place of its ids."""
    chunks = chunk_documents(documents, Tokenizer.from_file("byte_bpe_50k.json"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_packing_report` on the corpus."""
    return build_packing_report(read_corpus_table(spark, data_dir, "documents"))


def _iter_placements(plan: CuttingPlan, lengths: np.ndarray) -> Iterator[dict]:
    """For each length in each pattern, yield the rank range that fills the pattern's sequences."""
    next_rank, next_sequence = [0] * len(lengths), 0
    for pattern, n_sequences in plan.patterns:
        offset = 0
        for length_idx in np.flatnonzero(pattern)[::-1]:
            length = int(lengths[length_idx])
            per_sequence = int(pattern[length_idx])
            yield {
                "place_length": length,
                "first_rank": next_rank[length_idx],
                "end_rank": next_rank[length_idx] + n_sequences * per_sequence,
                "first_sequence": next_sequence,
                "first_offset": offset,
                "per_sequence": per_sequence,
            }
            next_rank[length_idx] += n_sequences * per_sequence
            offset += length * per_sequence
        next_sequence += n_sequences


def _rank_within_length(chunks: DataFrame, n_chunks: int) -> DataFrame:
    """Rank the chunks of each length from 0, using buckets to avoid sorting them in a single task."""
    n_buckets = min(n_chunks // _PIECES_PER_BUCKET, int(n_chunks**0.5)) + 1
    bucketed = chunks.withColumn("bucket", F.pmod("mark", F.lit(n_buckets)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    bucket_sizes = bucketed.groupBy("length", "bucket").count()
    bucket_offsets = bucket_sizes.select(
        "length", "bucket", (running_total - F.col("count")).alias("n_before")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("mark")
    )
    joined = bucketed.join(bucket_offsets, ["length", "bucket"])
    return joined.select(
        "length", "piece", (F.col("n_before") + row_number - 1).alias("rank")
    )
