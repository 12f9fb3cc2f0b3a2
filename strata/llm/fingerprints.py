"""Merkle fingerprints of documents: a digest tree over sections, paragraphs and their pieces.

Equal texts have equal roots. Where roots differ, only differing branches need a look: they lead to the
edited section, paragraph and piece. A fingerprint is text: the root, then the sections (``/``), their
paragraphs (``,``) and the digests of their pieces (``.``).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SECTION = re.compile(r"\n[ \t\r]*\n\s*")
PIECE = re.compile(r"[^.!?]{1,400}[.!?]*\s*|[.!?]+\s*")


def _digest(text: str, size: int = 8) -> str:
    return blake2b(text.encode(), digest_size=size).hexdigest()


def fingerprint(text: str) -> str:
    """The digest tree of ``text``: sections end at blank lines, paragraphs at line ends, pieces at sentence ends."""
    sections, at = [], 0
    for cut in [*SECTION.finditer(text), None]:
        end = cut.end() if cut else len(text)
        sections.append(",".join(".".join(map(_digest, PIECE.findall(p))) for p in text[at:end].split("\n")))
        at = end
    tree = "/".join(sections)
    return f"{_digest(tree, 16)}:{tree}"


def _pieces(found: str) -> list[str]:
    return [x for x in re.split(r"[/,.]", found.partition(":")[2]) if x]


def likeness(one: str, two: str) -> float:
    """Share of pieces that two fingerprints have in common: 1 for equal texts, 0 for nothing in common."""
    if one.partition(":")[0] == two.partition(":")[0]:
        return 1.0
    a, b = Counter(_pieces(one)), Counter(_pieces(two))
    return 2 * sum((a & b).values()) / max(a.total() + b.total(), 1)


def differing_branch(one: str, two: str) -> tuple[int, int, int] | None:
    """Section, paragraph and piece where two texts first differ; ``None`` for equal texts."""
    trees, path = [found.partition(":")[2] for found in (one, two)], []
    if trees[0] == trees[1]:
        return None
    for mark in "/,.":
        branches = [tree.split(mark) for tree in trees]
        path.append(next((k for k, (a, b) in enumerate(zip(*branches)) if a != b), min(map(len, branches))))
        trees = [b[path[-1]] if path[-1] < len(b) else "" for b in branches]
    return path[0], path[1], path[2]


def with_next_document(docs: DataFrame, visit: Callable[[int | None, str, str], tuple], fields: pa.Schema, schema: str) -> DataFrame:
    """``visit(id, text, next text)`` for each row of ``id, text``, next being the next smaller id (after the last, the first).

    Rows are dealt once, into ranges of ids. The first row of each range also goes to the range before it,
    which needs it as its last neighbour.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("id", [k / ranges for k in range(1, ranges)], 100 * ranges)).first()[0] if ranges > 1 else []
    at = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts or [])))).cast("array<long>"), lambda cut: cut < F.col("id")))
    rows = docs.withColumn("range", F.when(F.col("id").isNull(), 0).otherwise(at))
    heads = rows.groupBy("range").agg(F.max("id").alias("head"))  # one row per range
    order = Window.orderBy("range")
    above = F.coalesce(F.lead("range").over(order), F.min("range").over(Window.partitionBy()))
    heads = heads.select("head", above.alias("also"))
    rows = rows.join(F.broadcast(heads), F.col("id").eqNullSafe(F.col("head")), "left")
    copies = F.array_compact(F.array(F.struct("range", F.lit(False).alias("extra")), F.when(F.col("also").isNotNull(), F.struct(F.col("also").alias("range"), F.lit(True).alias("extra")))))
    dealt = rows.select("id", "text", F.explode(copies).alias("to")).select("id", "text", "to.range", "to.extra")
    dealt = dealt.repartitionById(ranges, F.col("range")).sortWithinPartitions("range", "extra", F.desc_nulls_last("id"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for k in range(0, len(batch), 256):
                for row in batch.slice(k, 256).to_pylist():
                    if held and held["range"] == row["range"]:
                        out.append(visit(held["id"], held["text"] or "", row["text"] or ""))
                    held = None if row["extra"] else row
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), fields)], schema=fields)

    return dealt.mapInArrow(walk, schema)


def fingerprint_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of all texts and of an edited form of each, and how alike they are.

    The edited text has its last ``n_chars // 2`` characters replaced by as many from the start of the next
    document (descending ids; after the last comes the first). Returns ``id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``. NULL texts count as empty. Rows without an id
    come last. Other columns are ignored. An empty table gives an empty result.
    """
    last = ("", fingerprint(""))

    def visit(key: int | None, text: str, following: str) -> tuple:
        nonlocal last
        own = last[1] if last[0] == text else fingerprint(text)
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        changed, last = fingerprint(edited), (following, fingerprint(following))
        return (key, len(text), sha256(edited.encode()).hexdigest(), own, changed, likeness(own, changed), likeness(own, last[1]))

    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return with_next_document(rows, visit, pa.schema(list(zip(names, kinds))),
                              "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def run_fingerprinted_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited form, with their likeness."""
    return fingerprint_edits(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")).withColumnRenamed("id", "doc_id")
