"""Write token sequences to shards in training order, for sequential reading by a trainer.

A keyed Feistel network assigns each sequence a slot (its position in the order) without a global
sort or lookup table. Slots are range-partitioned into fixed-stride shards, so any slot's offset
can be computed directly and training can resume from the step number alone.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.llm.batches import map_rows
from recordloom.llm.corpus import read_corpus_table, get_column_type, sanitized_text
from recordloom.llm.files import create, resolve_new_output_path, open_file
from recordloom.llm.hashing import mix64
from recordloom.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer, pack_ids
from recordloom.sinks import filesystem
from recordloom.sources.tables import create_small_dataframe
from recordloom.workspace import new_scratch_path, release_staged, stage

_MANIFEST_FILE = "manifest.json"
_PLAN_FILE = "_plan.json"
_FEISTEL_STEPS = 8
_SLOTS_PER_READ = 1_024


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of 0 to ``size - 1``, seeded by ``key``."""

    size: int
    key: str

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Map sequence ids to slots."""
        return self._walk(values, self._subkeys())

    def backward(self, values: np.ndarray) -> np.ndarray:
        """Map slots back to sequence ids."""
        return self._walk(values, self._subkeys()[::-1])

    def _subkeys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * _FEISTEL_STEPS), "<u8"
        )

    def _walk(self, values: np.ndarray, subkeys: np.ndarray) -> np.ndarray:
        """Encrypt over the next power-of-four domain, cycle-walking until values are in range."""
        if not ((values >= 0) & (values < self.size)).all():
            raise ValueError(f"sequences must be numbered from 0 to {self.size - 1}")
        half_bits = np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        values, pending = values.astype(np.uint64), np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for subkey in subkeys:
                left, right = right, left ^ (mix64(mix64(right + subkey)) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


@dataclass(frozen=True)
class Shards:
    """A folder of shards. A slot is ``sequence_length`` little-endian ids of ``id_bytes`` each."""

    folder: str
    n_sequences: int
    sequence_length: int
    slots_per_shard: int
    id_bytes: int
    pad_id: int
    key: str

    @classmethod
    def open(cls, folder: str) -> Shards:
        """Load the manifest of a completed write. Neither this nor :meth:`read` needs Spark."""
        with open_file(f"{folder}/{_MANIFEST_FILE}") as manifest:
            return cls(**json.loads(manifest.read()) | {"folder": folder})

    @property
    def order(self) -> Permutation:
        return Permutation(self.n_sequences, self.key)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.slots_per_shard)

    def path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:08d}.bin"

    def slots(self, shard: int) -> range:
        first_slot = shard * self.slots_per_shard
        return range(
            first_slot, min(first_slot + self.slots_per_shard, self.n_sequences)
        )

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[np.ndarray]:
        """Yield the padded sequences in slots ``[start, stop)``, seeking once per shard."""
        stop = self.n_sequences if stop is None else min(stop, self.n_sequences)
        while start < stop:
            shard, slot_offset = divmod(start, self.slots_per_shard)
            end = min(stop, self.slots(shard).stop)
            with open_file(self.path(shard)) as stream:
                stream.seek(slot_offset * self.stride)
                for first_slot in range(start, end, _SLOTS_PER_READ):
                    n_slots = min(_SLOTS_PER_READ, end - first_slot)
                    ids = np.frombuffer(
                        stream.read(n_slots * self.stride), f"<u{self.id_bytes}"
                    )
                    yield from ids.reshape(n_slots, self.sequence_length)
            start = end

    def batches(
        self, batch_size: int, step: int = 0, rank: int = 0, n_ranks: int = 1
    ) -> Iterator[np.ndarray]:
        """Yield this rank's slice of each global batch of ``batch_size``, starting at ``step``.

        Global batches do not depend on ``n_ranks``, so training can resume with a different number
        of ranks. Every rank gets the same number of batches; the last may be partial or empty.
        """
        if not 0 <= rank < n_ranks <= batch_size or step < 0:
            raise ValueError(
                "0 <= rank < n_ranks <= batch_size and 0 <= step must hold"
            )
        start = rank * batch_size // n_ranks
        stop = (rank + 1) * batch_size // n_ranks
        for batch_start in range(step * batch_size, self.n_sequences, batch_size):
            local_batch = np.array(
                [*self.read(batch_start + start, batch_start + stop)],
                f"<u{self.id_bytes}",
            )
            yield local_batch.reshape(-1, self.sequence_length)

    def table(self, spark: SparkSession) -> DataFrame:
        """Read the shards into a DataFrame of ``slot``, ``sequence_id`` and padded ``ids``."""

        def read_shards(shards: Iterator[tuple]) -> Iterator[tuple]:
            for (shard,) in shards:
                slots = self.slots(shard)
                sequence_ids = self.order.backward(np.array(slots)).tolist()
                ids = (
                    row.astype(TOKEN_ID_DTYPE).tobytes()
                    for row in self.read(slots.start, slots.stop)
                )
                yield from zip(slots, sequence_ids, ids)

        schema = "slot long, sequence_id long, ids binary"
        return map_rows(spark.range(self.n_shards), read_shards, schema)

    def record(self, ids: bytes | None) -> bytes:
        """Pad and serialize token ids into the fixed-width record for one slot."""
        ids = np.frombuffer(ids or b"", TOKEN_ID_DTYPE)
        if len(ids) > self.sequence_length or int(ids.max(initial=0)) >> (
            8 * self.id_bytes
        ):
            capacity = f"{self.sequence_length} ids of {self.id_bytes} bytes"
            raise ValueError(f"a sequence exceeds its slot of {capacity}")
        padded = np.full(self.sequence_length, self.pad_id, f"<u{self.id_bytes}")
        padded[: len(ids)] = ids
        return padded.tobytes()


def write_in_training_order(
    sequences: DataFrame,
    folder: str,
    key: str,
    sequence_length: int = 1024,
    slots_per_shard: int = 8_192,
    id_bytes: int = 2,
    pad_id: int = 0,
    n_passes: int = 4,
    resumable: bool = False,
) -> Shards:
    """Write materialized sequences (``sequence_id``, ``ids``) to a new folder, permuted by ``key``.

    Each of the ``n_passes`` rescans the input and shuffles only its own range of shards, reducing
    peak shuffle disk usage. The manifest is written last. Null, empty and short ``ids`` are padded,
    duplicates each get a slot, and empty input produces a manifest with no shards. The write fails
    if ids do not fit a slot or if sequence ids are not consecutive from 0.

    An interrupted ``resumable`` write can be rerun and skips completed passes. It scans the input
    one extra time to reject a folder that was started with different sequences.
    """
    spark = sequences.sparkSession
    is_resuming = resumable and filesystem.exists(spark, f"{folder}/{_PLAN_FILE}")
    output_path = (
        filesystem.qualified(spark, folder)
        if is_resuming
        else resolve_new_output_path(spark, folder)
    )
    layout = sequences.count(), sequence_length, slots_per_shard, id_bytes, pad_id
    shards = Shards(output_path, *layout, key)
    if resumable:
        _write_or_validate_plan(sequences, shards, f"{folder}/{_PLAN_FILE}")
    existing_paths = {
        f"{output_path}/{name}" for name in filesystem.list_names(spark, folder)
    }

    def write_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            with create(shards.path(shard)) as stream:
                for expected_slot, (_, slot, ids) in enumerate(
                    shard_rows, shards.slots(shard).start
                ):
                    if slot != expected_slot:
                        raise ValueError(
                            "sequences must be numbered without gaps or repeats"
                        )
                    stream.write(shards.record(ids))
            yield (shard,)

    with_slots = sequences.select(_permuted_slot(shards.order).alias("slot"), "ids")
    with_slots = with_slots.selectExpr(
        f"slot DIV {slots_per_shard} AS shard", "slot", "ids"
    )
    shards_per_pass = max(1, -(-shards.n_shards // n_passes))
    n_partitions = min(
        shards_per_pass, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    for first_shard in range(0, shards.n_shards, shards_per_pass):
        if existing_paths.issuperset(
            map(
                shards.path,
                range(shards.n_shards)[first_shard : first_shard + shards_per_pass],
            )
        ):
            continue
        # The range boundaries are known, so partitioning does not need to sample the slots.
        partition_id = F.expr(
            f"int((shard - {first_shard}) * {n_partitions} DIV {shards_per_pass})"
        )
        pass_rows = with_slots.filter(
            F.col("shard").between(first_shard, first_shard + shards_per_pass - 1)
        )
        sorted_rows = pass_rows.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("slot")
        release_staged(stage(map_rows(sorted_rows, write_shards, "shard long"))[0])
    if f"{output_path}/{_MANIFEST_FILE}" not in existing_paths:
        filesystem.write_json(spark, f"{folder}/{_MANIFEST_FILE}", asdict(shards))
    return shards


def concatenate_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    sequence_length: int = 1024,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them into materialized sequences.

    Returns ``sequence_id`` (from 0), ``ids``, ``n_tokens`` and ``doc_ids``. Each input partition is
    packed independently without a shuffle, so only its last sequence can be short. Null or empty
    text produces just ``eos_id``, null and duplicate ids get no special handling, and long texts
    span multiple sequences. Other columns are ignored, and empty input produces no sequences.
    """
    spark = documents.sparkSession
    encoder_factory = tokenizer.for_tasks(documents.sparkSession)
    eos = pack_ids([eos_id])
    sequence_bytes = sequence_length * TOKEN_ID_DTYPE.itemsize

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple[bytes, list]]:
        encode = encoder_factory()
        remainder = b""
        doc_ids = []
        for doc_id, text in rows:
            ids = remainder + encode(text) + eos
            doc_ids = [*doc_ids, doc_id] if remainder else [doc_id]
            aligned_length = len(ids) - len(ids) % sequence_bytes
            for start in range(0, aligned_length, sequence_bytes):
                yield ids[start : start + sequence_bytes], doc_ids
                doc_ids = [doc_id]
            remainder = ids[aligned_length:]
        if remainder:
            yield remainder, doc_ids

    def build_sequence_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        for index, (ids, doc_ids) in enumerate(pack_partition(rows)):
            yield partition_id, index, ids, len(ids) // TOKEN_ID_DTYPE.itemsize, doc_ids

    columns = "chain int, number long, ids binary, n_tokens long"
    schema = f"{columns}, doc_ids array<{get_column_type(documents, 'doc_id')}>"
    sequences, _ = stage(
        map_rows(
            documents.select("doc_id", sanitized_text()), build_sequence_rows, schema
        )
    )
    # Only one count per input partition is collected and broadcast.
    partition_counts = dict(sorted(sequences.groupBy("chain").count().collect()))
    partition_offsets = zip(
        partition_counts, accumulate(partition_counts.values(), initial=0)
    )
    offsets = (
        {"chain": partition_id, "first": offset}
        for partition_id, offset in partition_offsets
    )
    offsets = create_small_dataframe(spark, offsets, "chain int, first long")
    with_offsets = sequences.join(F.broadcast(offsets), "chain")
    return with_offsets.selectExpr(
        "first + number AS sequence_id", "ids", "n_tokens", "doc_ids"
    )


def training_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None, key: str = "epoch-0"
) -> DataFrame:
    """Write all documents as shards of 1,024-token sequences and return per-slot metadata.

    The checksum covers the ids read back from the shard, excluding padding.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    sequences = concatenate_documents(
        documents, Tokenizer.from_file("byte_bpe_50k.json")
    )
    shards = write_in_training_order(
        sequences, folder or new_scratch_path(spark, "shards"), key
    )
    n_unpadded_bytes = F.col("n_tokens").cast("int") * TOKEN_ID_DTYPE.itemsize
    short_sequences = sequences.filter(F.col("n_tokens") < shards.sequence_length)
    # Safe to broadcast: each input partition has at most one short sequence.
    slots = shards.table(spark).join(
        F.broadcast(short_sequences.select("sequence_id", "n_tokens")),
        "sequence_id",
        "left",
    )
    unpadded = F.coalesce(F.substr("ids", F.lit(1), n_unpadded_bytes), "ids")
    checksums = slots.select(
        "sequence_id", "slot", F.crc32(unpadded).alias("ids_crc32")
    )
    return checksums.join(sequences.drop("ids"), "sequence_id").selectExpr(
        "slot",
        f"slot DIV {shards.slots_per_shard} AS shard",
        f"slot % {shards.slots_per_shard} * {shards.stride} AS byte_offset",
        "sequence_id",
        "n_tokens",
        "ids_crc32",
        "doc_ids",
    )


def _write_or_validate_plan(sequences: DataFrame, shards: Shards, path: str) -> None:
    """Save the write plan, or raise if it differs from the plan of an earlier attempt."""
    spark = sequences.sparkSession
    (digest,) = sequences.agg(F.bit_xor(F.xxhash64("sequence_id", "ids"))).first()
    plan = asdict(shards) | {"folder": None, "digest": digest}
    if not filesystem.exists(spark, path):
        filesystem.write_json(spark, path, plan)
    elif filesystem.read_json(spark, path) != plan:
        raise ValueError(f"{shards.folder} was begun with other sequences or settings")


def _permuted_slot(permutation: Permutation) -> Column:
    def feistel_slot(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(sequence_ids.fill_null(-1).to_numpy()))

    # Marked nondeterministic only to stop filter pushdown from duplicating the UDF call.
    return F.arrow_udf(feistel_slot, "long").asNondeterministic()("sequence_id")
