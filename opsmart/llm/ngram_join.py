"""Near-duplicate documents by the exact Jaccard similarity of their word n-gram sets: a grouped prefix join.

Two sets can only be similar enough if they share one of the first shingles, the prefix, in an order that holds for all
documents. Here shingles with small hashes come first, and of these the ones that fewest documents have. So only the
shingles with small hashes are counted, a fixed share of all, and a document whose prefix no other document touches is
done. The others do the same again with a larger share, so that their prefixes hold rarer shingles. Documents with equal sets count once. Those with identical prefixes and sizes form a group, and groups meet on
shared prefix shingles. Pairs that pass the size filter are expanded to documents and verified on the whole sets.

Not every pair of a large group of copies is compared. First each document is compared with a few that serve as centres
of its shingles; the links found join documents into components. Later rounds take only documents that share shingles
across components, and put all their shingles in order, the rarest first. What was changed in a copy then comes before what
its group has in common, so the place of the first common shingle rules out most pairs that are too different. These rounds
compare with centres again, then all remaining pairs across components. So no link between components is lost, and a group
of near copies costs about as many comparisons as it has documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmart.llm.components import components
from opsmart.llm.idfilter import IdFilter
from opsmart.llm.stored import stored
from opsmart.llm.textarrays import mixed, shingle_sets, short_batches
from opsmart.llm.workermemory import free_kept_memory

# Shingles that are counted, for each one that a prefix holds: of all documents, and of those that share some there.
COUNTED_PER_PREFIX = 1.3
COUNTED_AGAIN_PER_PREFIX = 3.0
CENTRE_ROUNDS = 2
CENTRES_PER_DOCUMENT = 4
MEMBERS_PER_TASK_KEY = 256


def _texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))


def _shared_at_least(size: int, percent: int) -> int:
    """Of a set of this size, how many shingles a similar enough set must have too."""
    return -(-size * percent // 100)


def low_shingles(docs: DataFrame, width: int, percent: int, share: float = 1.0, among: IdFilter | None = None) -> DataFrame:
    """Each document's number of shingles, a 128-bit digest of the set, and the given share of all shingles.

    These are the ones with the smallest hashes, and as many more as the document's prefix needs. among: leave out documents
    whose id this filter doesn't pass.
    """
    bound = np.uint64(min(2**64 - 1, int(2**64 * share)))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept_memory()
        for batch in short_batches(batches):
            if among:
                batch = batch.filter(pa.array(among.mask(batch.column(0).to_numpy())))
            n, first, second, low = [], [], [], []
            for own in shingle_sets(batch.column(1), width):
                n.append(len(own))
                first.append(own.sum(dtype=np.uint64))
                second.append(mixed(own).sum(dtype=np.uint64))
                low.append(own[: max(int(np.searchsorted(own, bound)), len(own) - _shared_at_least(len(own), percent) + 1)])
            ends = np.cumsum([0, *map(len, low)]).astype(np.int32)
            values = np.concatenate(low) if low else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (first, second)),
                 pa.ListArray.from_arrays(ends, pa.array(values.view(np.int64)))], ["doc_id", "n", "first", "second", "low"])

    return docs.mapInArrow(described, "doc_id long, n long, first long, second long, low array<long>")


def shared_prefixes(classes: DataFrame, percent: int) -> DataFrame:
    """rep, n and the prefix shingles that other documents have too, of the documents (rep, n, low) with such ones.

    Shingles that one document alone has come first in its order, so they need not be sent back to it; `alone` is their
    number.
    """
    single = classes.select("rep", F.explode("low").alias("shingle"))
    counts = single.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    found = single.join(counts, "shingle").groupBy("rep").agg(F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("known"))
    length = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    alone = F.size("low") - F.size("known")
    left = (length - alone).cast("int")
    return found.join(classes, "rep").where(left > 0).select(
        "rep", "n", alone.alias("alone"), F.transform(F.slice("known", 1, F.greatest(left, F.lit(0))), lambda x: x["shingle"]).alias("prefix"))


def _sets_of(docs: DataFrame, wanted: DataFrame, width: int, percent: int, share: float = 1.0) -> DataFrame:
    """rep, n and the given share of all shingles of the documents whose doc_id is wanted."""
    found = low_shingles(docs.where("doc_id is not null"), width, percent, share, among=IdFilter.of(wanted, "doc_id"))
    return stored(found.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("rep"), "n", "low"))


def _in_several(prefixes: DataFrame) -> DataFrame:
    """The rows (rep, shingle, ...) of shingles that stand in the prefixes of several documents."""
    several = prefixes.groupBy("shingle").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high")
    return prefixes.join(several, "shingle", "left_semi")


def _placed_shingles(prefixes: DataFrame) -> DataFrame:
    """A row for each shingle that stands in several prefixes; `alone` now counts all shingles before it in its document."""
    each = prefixes.select("*", F.posexplode("prefix").alias("at", "shingle"))
    return stored(_in_several(each.withColumn("alone", F.col("alone") + F.col("at")).drop("at", "prefix")))


def _across_components(shared: DataFrame, found: DataFrame) -> DataFrame:
    """The rows (shingle, doc_id, n, alone, component) of shingles whose documents lie in different components."""
    placed = stored(shared.join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "shingle", F.col("rep").alias("doc_id"), "n", "alone", F.coalesce("component", "rep").alias("component")))
    split = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return stored(placed.join(split, "shingle", "left_semi"))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets whose first common shingle this is can be similar enough.

    `alone` counts the shingles before it in each document's order, which the other document lacks.
    """
    shared = F.least(*(F.col(f"{x}n") - F.col(f"{x}alone") for x in (a, b)))
    return shared * 100 >= (F.col(f"{a}n") + F.col(f"{b}n") - shared) * percent


def verified_links(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole shingle sets are similar enough.

    Only documents in pairs send their texts, compressed; a filter of fixed size finds them. The pairs of one `a` are spread
    over several keys if they are many.
    """
    asked = pairs.groupBy("a").count().select("a", F.ceil(F.col("count") / MEMBERS_PER_TASK_KEY).cast("int").alias("keys"))
    members = pairs.join(asked, "a").select(
        "a", F.pmod(F.xxhash64("b"), F.col("keys")).cast("int").alias("key"), F.col("b").alias("doc_id"), F.lit(1).alias("part"))
    centres = asked.select("a", F.explode(F.sequence(F.lit(0), F.col("keys") - 1)), F.col("a"), F.lit(0))
    wanted = stored(members.union(centres))
    known = IdFilter.of(wanted, "doc_id")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, own, codec = None, np.empty(0, np.uint64), pa.Codec("zstd")
        for batch in short_batches(batches):
            links: list[tuple[int, int]] = []
            texts = pa.array([codec.decompress(x, n, asbytes=True) for x, n in zip(*(batch.column(k).to_pylist() for k in ("packed", "size")))], pa.binary())
            for a, doc_id, part, other in zip(*(batch.column(k).to_pylist() for k in ("a", "doc_id", "part")), shingle_sets(texts.cast(pa.string()), width)):
                if part == 0:
                    centre, own = a, other
                elif centre == a and len(own) and len(other):
                    same = int((own[np.minimum(np.searchsorted(own, other), len(own) - 1)] == other).sum())
                    if 100 * same >= percent * (len(own) + len(other) - same):
                        links.append((a, doc_id))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in short_batches(batches):
            batch = batch.filter(pa.array(known.mask(batch.column(0).to_numpy())))
            texts = [x.encode() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array([codec.compress(x, asbytes=True) for x in texts], pa.binary())],
                ["doc_id", "size", "packed"])

    found = docs.where("doc_id is not null and text is not null").mapInArrow(packed, "doc_id long, size long, packed binary").join(wanted, "doc_id")
    return stored(found.repartition("a", "key").sortWithinPartitions("a", "key", "part").select(
        "a", "doc_id", "part", "size", "packed").mapInArrow(compared, "a long, b long"))


def _centre_pairs(shared: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each document of a shingle (shingle, doc_id, n, alone, component) with a few of its shingles' centres.

    A shingle's centre is the document with the fewest shingles before it, which the others most likely resemble: of a
    text and its changed copies, the text. Ties are broken in an order drawn for this turn.
    """
    rank = F.struct((F.col("alone") / F.col("n")).alias("share"), F.xxhash64("doc_id", F.lit(turn)).alias("r"), "doc_id", "n", "alone", "component")
    centre = shared.groupBy("shingle").agg(F.min(rank).alias("c"))
    fit = (F.col("component") != F.col("c.component")) & _may_link("", "c.", percent)
    near = shared.join(centre, "shingle").where(fit).groupBy(F.col("doc_id").alias("b")).agg(F.sort_array(F.collect_set("c")).alias("c"))
    return near.select(F.explode(F.transform(F.slice("c", 1, CENTRES_PER_DOCUMENT), lambda c: c["doc_id"])).alias("a"), "b")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's number of distinct shingles and the smallest document id that links lead to.

    Two documents are linked when 100 * shared shingles >= percent * shingles of both together. A text with fewer
    words than `width` has its whole sequence as one shingle; one without words, or NULL, is linked with nothing.
    Returns doc_id, n_shingles, component_id. Rows repeated in full are answered alike.
    """
    docs = _texts(docs, doc_id, text)
    described = stored(low_shingles(docs, width, percent, COUNTED_PER_PREFIX * (100 - percent) / 100))
    same = ["n", "first", "second"]
    sets = stored(described.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("rep"), F.first("low").alias("low")))
    touched = stored(_in_several(shared_prefixes(sets.select("rep", "n", "low"), percent).select("rep", F.explode("prefix").alias("shingle"))).select(
        F.col("rep").alias("doc_id")).distinct())
    whole = _sets_of(docs, touched, width, percent, COUNTED_AGAIN_PER_PREFIX * (100 - percent) / 100)
    prefixes = stored(shared_prefixes(whole, percent))
    classes = stored(prefixes.join(prefixes.groupBy("n", "prefix").agg(F.min("rep").alias("group")), ["n", "prefix"]))

    shared = _placed_shingles(classes)
    leading = shared.where("rep = group").select("shingle", F.col("rep").alias("doc_id"), "n", "alone", F.col("rep").alias("component"))
    members = classes.where("rep != group").select(F.col("group").alias("a"), F.col("rep").alias("b"))
    done = stored(_centre_pairs(leading, 0, percent).union(members))
    links = verified_links(docs, done, width, percent)
    found = components(links)
    apart = stored(_across_components(shared, found).select("doc_id").distinct())
    shared = _placed_shingles(shared_prefixes(_sets_of(docs, apart, width, percent), percent))
    for turn in range(1, CENTRE_ROUNDS + 1):
        placed = _across_components(shared, found)
        pairs = _centre_pairs(placed, turn, percent) if turn < CENTRE_ROUNDS else _pairs_across(placed, percent)
        seen = done.union(done.select("b", "a"))
        pairs = stored(pairs.join(seen, ["a", "b"], "left_anti"))
        done, links = done.union(pairs), links.union(verified_links(docs, pairs, width, percent))
        found = components(links)
    known = sets.select(*same, "rep").join(found.withColumnRenamed("node", "rep"), "rep", "left").select(*same, F.coalesce("component", "rep").alias("component"))
    return described.select("doc_id", *same).join(known, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def _pairs_across(shared: DataFrame, percent: int) -> DataFrame:
    """All pairs of a shingle's documents that lie in different components and may be similar enough."""
    left, right = (shared.select("shingle", *[F.col(c).alias(f"{side}_{c}") for c in ("doc_id", "n", "alone", "component")]) for side in "ab")
    return left.join(right, "shingle").where(
        (F.col("a_doc_id") < F.col("b_doc_id")) & (F.col("a_component") != F.col("b_component")) & _may_link("a_", "b_", percent)
    ).select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b")).distinct()


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each component the one with the smallest id stays, with all columns."""
    dropped = similar_documents(docs, width, percent, doc_id, text).where("doc_id != component_id").select(F.col("doc_id").alias(doc_id))
    return docs.join(dropped, doc_id, "left_anti").select(*docs.columns)
