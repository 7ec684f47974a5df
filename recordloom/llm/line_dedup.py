"""Deduplicate lines shared by many documents, using an index that supports inserts and deletes.

The index has three tables, and every update appends one generation to each:

- ``references`` is a change log of lines added (+1) or removed (-1) per document;
- ``counts`` stores each updated line's exact document count and keeper (the document retaining it);
- ``filters`` stores a cuckoo filter of the frequent lines for each updated shard.

A line is inserted into its filter when its count reaches the threshold and deleted when the count
falls below it. Lines are probed map-side; only filter hits are joined with the exact counts.
Counts are updated incrementally, and a line's other references are aggregated only if its keeper
was removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.llm.batches import map_rows, slice_by_weight
from recordloom.llm.corpus import (
    add_row_key,
    read_corpus_table,
    get_column_type,
    join_findings,
)
from recordloom.llm.cuckoo import CuckooFilter, might_contain, concat_filters
from recordloom.operators.bloom import BloomFilter
from recordloom.operators.skew import get_broadcast_threshold, lookup_join
from recordloom.sinks import filesystem
from recordloom.sinks.files import write_parquet
from recordloom.sources.tables import create_small_dataframe
from recordloom.workspace import (
    new_scratch_path,
    release_staged,
    releasing_stages,
    stage,
    stage_and_count,
)

DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key FROM numbered
), frequent AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, coalesce(keeper != doc_id, false) AS dropped FROM keyed LEFT JOIN frequent USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

# The halves of a line's 128-bit digest: "high" selects the shard and "low" is the filter key.
_KEY_COLUMNS = ["high", "low"]
_TABLES_PREFIX = "tables-"
_SCHEMAS = {
    "references": "high long, low long, doc_id long, change int",
    "counts": "high long, low long, n_documents long, keeper long, n_before long, generation int",
    "filters": "shard int, table binary, generation int",
}


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds that define a frequent line, and the number of filter shards.

    Each filter is built by a single task, so use at least one shard per million frequent lines.
    """

    min_length: int = 40
    min_documents: int = 5
    n_shards: int = 1_024


class LineIndex:
    """An incremental, single-writer index of document lines, stored in ``folder``.

    A line's key is its text with ASCII whitespace trimmed and A-Z lowercased. A line whose key has
    at least ``min_length`` characters and occurs in at least ``min_documents`` documents is retained
    only in its keeper, the document with the largest id. Rows with the same id, including null,
    count as one document; null sorts lowest. An update takes effect only once its commit record is
    written, so a failed update leaves the index unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: LineDedupConfig = LineDedupConfig(),
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._rules = rules
        commit_files = (
            name
            for name in filesystem.list_names(spark, folder)
            if name.endswith(".json")
        )
        commits = [
            filesystem.read_json(spark, f"{folder}/{name}") for name in commit_files
        ]
        if commits and commits[0]["rules"] != asdict(rules):
            raise ValueError(
                f"{folder} was built with other rules: {commits[0]['rules']}"
            )
        last_compaction = max(
            (i for i, commit in enumerate(commits) if commit.get("compacted")),
            default=0,
        )
        self._generations = [commit["tables"] for commit in commits[last_compaction:]]
        self._n_records = len(commits)
        self._shard = F.pmod("high", F.lit(rules.n_shards)).cast("int").alias("shard")

    def add(self, documents: DataFrame) -> DataFrame:
        """Index the documents and return their :meth:`deduplicate` result after the update.

        Adding a document is idempotent. To replace its text, remove it first.
        """
        rows = add_row_key(documents)
        lines, n_lines = stage_and_count(self._lines(rows))
        incoming = lines.select(
            *_KEY_COLUMNS, F.col("row.doc_id").cast("long").alias("doc_id")
        )
        existing = self._live(
            BloomFilter(incoming, ["doc_id"], n_lines).passing(
                self._table("references")
            )
        )
        self._apply(
            incoming.subtract(existing) if self._generations else incoming.distinct(),
            change=1,
        )
        return self._without_frequent(rows, lines)

    def remove(self, documents: DataFrame) -> None:
        """Remove documents from the index by ``doc_id``, as if they had never been added."""
        null_safe_id = F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias(
            "id"
        )
        references = self._table("references").select("*", null_safe_id)
        to_remove = lookup_join(
            references, documents.select(null_safe_id).distinct(), ["id"], "semi"
        )
        self._apply(self._live(to_remove), change=-1)

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Drop each frequent line from every document except its keeper.

        Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_dropped`` and ``document``,
        which holds all input columns unchanged. A null or empty text counts as one empty line, and
        a text with all lines dropped becomes empty. Texts and lines may have any length. Duplicate
        rows each get the same result, and empty input gives an empty result.
        """
        rows = add_row_key(documents)
        return self._without_frequent(rows, stage_and_count(self._lines(rows))[0])

    def compact(self) -> None:
        """Merge all generations into one that contains no data about removed documents."""
        dir_name = _new_tables_dir_name()
        tables = {
            "references": self._live(self._table("references")).withColumn(
                "change", F.lit(1)
            ),
            "counts": _newest(self._table("counts")).filter("n_documents > 0"),
            "filters": self._filters().withColumn("generation", F.lit(self._n_records)),
        }
        for table, df in tables.items():
            write_parquet(df, f"{self._folder}/{dir_name}/{table}")
        self._commit(dir_name, compacted=True)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by compaction or an interrupted update.

        They are safe to delete while no job is using the index.
        """
        in_use = LineIndex(self._spark, self._folder, self._rules)._generations
        names = set(filesystem.list_names(self._spark, self._folder)) - set(in_use)
        return [
            f"{self._folder}/{name}"
            for name in sorted(names)
            if name.startswith(_TABLES_PREFIX)
        ]

    def _lines(self, rows: DataFrame) -> DataFrame:
        """Return the ``number`` and key digest of each line that meets the minimum length."""
        min_length = self._rules.min_length

        def digest_lines(texts: Iterator[tuple]) -> Iterator[tuple]:
            for row, text in texts:
                keys = [line.strip() for line in text.lower().split(b"\n")]
                line_numbers = [
                    n for n, key in enumerate(keys) if _has_min_length(key, min_length)
                ]
                digests = b"".join(
                    [xxhash.xxh3_128_digest(keys[n]) for n in line_numbers]
                )
                digest_halves = np.frombuffer(digests, ">i8").tolist()
                yield row, line_numbers, digest_halves[::2], digest_halves[1::2]

        array_fields = "number array<int>, high array<long>, low array<long>"
        texts = rows.select("row", F.col("text").cast("binary"))
        line_digests = map_rows(
            texts, digest_lines, f"row {get_column_type(rows, 'row')}, {array_fields}"
        )
        return line_digests.select(
            "row", F.inline(F.arrays_zip("number", *_KEY_COLUMNS))
        )

    def _apply(self, references: DataFrame, change: int) -> None:
        """Write a generation that adds (+1) or removes (-1) the references, then commit it."""
        dir_name = _new_tables_dir_name()
        generation = F.lit(self._n_records).alias("generation")
        folder = f"{self._folder}/{dir_name}"
        references = references.withColumn("change", F.lit(change))
        change_log = write_parquet(references, f"{folder}/references")
        with releasing_stages():
            counts = self._touched(change_log.rows, change_log.n_rows)
            if change > 0:
                counts = counts.withColumn("keeper", F.greatest("keeper", "largest"))
            else:
                counts = self._with_heirs(counts, change_log.rows)
            counts = counts.select(
                *_KEY_COLUMNS, "n_documents", "keeper", "n_before", generation
            )
            counts = write_parquet(counts, f"{folder}/counts").rows
        write_parquet(
            self._changed_filters(counts).select("*", generation), f"{folder}/filters"
        )
        self._commit(dir_name)

    def _commit(self, dir_name: str, compacted: bool = False) -> None:
        commit = {
            "rules": asdict(self._rules),
            "tables": dir_name,
            "compacted": compacted,
        }
        filesystem.write_json(
            self._spark, f"{self._folder}/{self._n_records:08d}.json", commit
        )
        self._generations = [dir_name] if compacted else [*self._generations, dir_name]
        self._n_records += 1

    def _touched(self, changes: DataFrame, n_changes: int) -> DataFrame:
        """Return each changed key's old and new counts, old keeper and ``largest`` changed id."""
        aggregates = F.sum("change").alias("change"), F.max("doc_id").alias("largest")
        deltas = changes.groupBy(_KEY_COLUMNS).agg(*aggregates)
        if self._generations:
            stored = _newest(
                BloomFilter(changes, _KEY_COLUMNS, n_changes).passing(
                    self._table("counts")
                )
            )
            deltas = deltas.join(
                stored.select(*_KEY_COLUMNS, "n_documents", "keeper"),
                _KEY_COLUMNS,
                "left",
            )
        else:
            deltas = deltas.selectExpr(
                "*", "0L AS n_documents", "bigint(NULL) AS keeper"
            )
        old_count = F.zeroifnull("n_documents")
        return deltas.withColumns(
            {"n_before": old_count, "n_documents": old_count + F.col("change")}
        )

    def _with_heirs(self, counts: DataFrame, removals: DataFrame) -> DataFrame:
        """Replace each removed keeper with the largest document id that still has the line."""
        keeper_removed = F.expr("largest <=> keeper")
        needs_keeper = keeper_removed & (F.col("n_documents") > 0)
        counts, metrics = stage(counts, n_inherited=F.count_if(needs_keeper))
        key_filter = BloomFilter(
            counts.filter(needs_keeper), _KEY_COLUMNS, metrics["n_inherited"]
        )
        live_references = self._live(
            key_filter.passing(self._table("references").unionByName(removals))
        )
        new_keepers = live_references.groupBy(_KEY_COLUMNS).agg(
            F.max("doc_id").alias("heir")
        )
        keeper = F.when(keeper_removed, F.col("heir")).otherwise(F.col("keeper"))
        return counts.join(new_keepers, _KEY_COLUMNS, "left").withColumn(
            "keeper", keeper
        )

    def _changed_filters(self, counts: DataFrame) -> DataFrame:
        """Return the updated filter for each shard in which a key crossed the threshold."""
        is_frequent, was_frequent = (
            F.col(c) >= self._rules.min_documents for c in ("n_documents", "n_before")
        )
        crossed = (F.col("generation") == self._n_records) & (
            is_frequent != was_frequent
        )
        keys = self._once_frequent(self._table("counts").unionByName(counts))
        keys = keys.select(
            self._shard, "low", is_frequent.alias("frequent"), crossed.alias("crossed")
        )
        shards = keys.groupBy("shard").cogroup(self._filters().groupBy("shard"))
        return shards.applyInArrow(_update_filter, "shard int, table binary")

    def _without_frequent(self, rows: DataFrame, lines: DataFrame) -> DataFrame:
        filter_hits, hit_counts = zip(*self._probe(lines))
        frequent = self._once_frequent(self._table("counts"))
        frequent = frequent.filter(F.col("n_documents") >= self._rules.min_documents)
        keepers = frequent.select(*_KEY_COLUMNS, "keeper")
        candidates = reduce(DataFrame.union, filter_hits)
        confirmed = lookup_join(
            candidates, keepers, _KEY_COLUMNS, n_rows=sum(hit_counts)
        )
        duplicates_by_row = confirmed.filter("NOT row.doc_id <=> keeper").groupBy("row")
        annotated = join_findings(
            rows, duplicates_by_row.agg(F.collect_set("number").alias("dropped"))
        )
        release_staged(lines, *filter_hits)

        with_lines = annotated.withColumn("lines", F.split("text", "\n"))
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
        )
        deduplicated_text = F.array_join(
            F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
        )
        return with_lines.select(
            "doc_id",
            F.when(F.isnull("dropped"), F.col("text"))
            .otherwise(deduplicated_text)
            .alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.array_size("dropped"), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
            "document",
        )

    def _probe(self, lines: DataFrame) -> Iterator[tuple[DataFrame, int]]:
        """Stage the lines that pass the filters, batching shards to fit the broadcast threshold."""
        filters = self._filters()
        n_shards = self._rules.n_shards
        filter_sizes = dict(filters.select("shard", F.length("table")).collect())
        weights = np.array([filter_sizes.get(shard, 0) for shard in range(n_shards)])
        for shards in slice_by_weight(
            weights, max(1, get_broadcast_threshold(self._spark))
        ):
            in_shard_range = F.col("shard").between(shards.start, shards.stop - 1)
            tables = concat_filters(
                dict(filters.filter(in_shard_range).collect()), n_shards
            )
            broadcast_filters = self._spark.sparkContext.broadcast(tables)
            probes = lines.select("*", self._shard).filter(in_shard_range)
            yield stage_and_count(
                probes.mapInArrow(_make_filter_prober(broadcast_filters), probes.schema)
            )
            broadcast_filters.unpersist()

    def _once_frequent(self, counts: DataFrame) -> DataFrame:
        """Return each key's latest record whose old or new count meets the frequency threshold."""
        max_count = F.greatest("n_documents", "n_before")
        return _newest(counts.filter(max_count >= self._rules.min_documents))

    def _filters(self) -> DataFrame:
        latest_filter = F.max_by("table", "generation").alias("table")
        return self._table("filters").groupBy("shard").agg(latest_filter)

    def _table(self, name: str) -> DataFrame:
        if not self._generations:
            return create_small_dataframe(self._spark, [], _SCHEMAS[name])
        paths = (
            f"{self._folder}/{generation}/{name}" for generation in self._generations
        )
        return self._spark.read.schema(_SCHEMAS[name]).parquet(*paths)

    @staticmethod
    def _live(references: DataFrame) -> DataFrame:
        net_changes = references.groupBy(*_KEY_COLUMNS, "doc_id").agg(
            F.sum("change").alias("balance")
        )
        return net_changes.filter("balance > 0").drop("balance")


def deduplicate_lines(
    documents: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate lines within a corpus, using a new index in the shared scratch folder."""
    spark = documents.sparkSession
    return LineIndex(spark, new_scratch_path(spark, "line-index"), rules).add(documents)


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and its remaining text's SHA-256."""
    cleaned = deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def _new_tables_dir_name() -> str:
    return f"{_TABLES_PREFIX}{uuid.uuid4().hex}"


def _newest(counts: DataFrame) -> DataFrame:
    fields = ("n_documents", "keeper", "n_before", "generation")
    return counts.groupBy(_KEY_COLUMNS).agg(
        *(F.max_by(f, "generation").alias(f) for f in fields)
    )


def _has_min_length(key: bytes, min_chars: int) -> bool:
    return len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars


def _update_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    """Insert or delete the keys that crossed the threshold in a shard's filter.

    If the filter is full, rebuild it from the exact set of frequent keys.
    """
    changed_keys = keys.filter(keys["crossed"]).sort_by("low")
    is_frequent = pc.field("frequent")
    if not len(changed_keys):
        return stored.slice(0, 0)
    cuckoo = (
        CuckooFilter(stored["table"][0].as_py())
        if len(stored)
        else CuckooFilter.holding([])
    )
    for key in changed_keys.filter(~is_frequent)["low"].to_pylist():
        cuckoo.delete(key)
    if not all(map(cuckoo.insert, changed_keys.filter(is_frequent)["low"].to_pylist())):
        cuckoo = CuckooFilter.holding(
            sorted(keys.filter(is_frequent)["low"].to_pylist())
        )
    return pa.table({"shard": keys["shard"][:1], "table": [cuckoo.to_bytes()]})


def _make_filter_prober(
    filters: Broadcast,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes = batch["shard"].to_numpy(), batch["low"].to_numpy()
            yield batch.filter(might_contain(*filters.value, *probes))

    return probe_filters
