"""Near-duplicate grouping by SuperMinHash signatures.

Every document becomes a set of word shingles.  A SuperMinHash signature gives
each shingle a random permutation of the signature's slots: its j-th slot gets
the value j plus a random fraction, and a slot keeps its smallest value.  Slots
of one shingle are never drawn twice, which lowers the variance against
independent hashes, and a text is done once every slot holds less than the next
step could give, which long texts reach after one or two steps.

Signatures are cut into bands.  Documents that share a band are candidates; a
link counts only after both full shingle sets were compared.  Union-find turns
links into groups.

Work stays linear in a group's size: documents with equal sets are one class
from the start, and the classes in a band are compared with one of them first.
Only classes that are still in different groups afterwards are compared in
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.common import freeing, saved
from podium.llm.components import components
from podium.llm.placed import PLACE, placed
from podium.llm.shingles import mix, shingle_sets, text_slices
from podium.sources.storage import ship_package

#: Slots of a signature, and how many of them make a band at most.
SLOTS, ROWS = 96, 4
#: Bands are as narrow as it takes to miss no more pairs than this at the least similarity.
MISSED = 1e-5
#: Rounds in which each class is compared with one other before all that is left is.
STAR_ROUNDS = 2
#: A set's outline: every shingle flips one of so many bits.  Two outlines differ at most in
#: as many bits as there are shingles in one set only, so no similar pair is ever ruled out.
OUTLINE_BITS = 1024
OUTLINE = [f"outline{k}" for k in range(OUTLINE_BITS // 64)]
FRACTION = 25  # bits of the random fraction; the step is kept above them


def super_minhash(rows: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """Signatures, one line of SLOTS numbers per text, from its distinct shingles.

    Texts without shingles keep the largest value in every slot.
    """
    signature = np.full(texts * SLOTS, np.iinfo(np.uint32).max, np.uint32)
    drawn: list[np.ndarray] = []
    for step in range(SLOTS):
        if not len(rows):
            break
        bits = mix(hashes + mix(np.array([step + 1], np.uint64)))
        pick = step + ((bits >> np.uint64(40)) % np.uint64(SLOTS - step)).astype(np.uint8)
        slot = pick.copy()
        for earlier in range(step - 1, -1, -1):  # undo the swaps of earlier steps
            slot[slot == drawn[earlier]] = earlier
        value = (np.uint32(step) << np.uint32(FRACTION)) | (
            bits & np.uint64((1 << FRACTION) - 1)
        ).astype(np.uint32)
        np.minimum.at(signature, rows * SLOTS + slot, value)
        drawn.append(pick)
        largest = signature.reshape(-1, SLOTS).max(axis=1)
        active = (largest >= np.uint32((step + 1) << FRACTION))[rows]
        if not active.all():
            rows, hashes = rows[active], hashes[active]
            drawn = [x[active] for x in drawn]
    return signature.reshape(-1, SLOTS)


def band_rows(percent: int) -> int:
    """Slots in a band: 4 find a pair with similarity 0.8 but for 3 in a million; lower ones need fewer."""
    fitting = (rows for rows in range(ROWS, 1, -1) if (1 - (percent / 100) ** rows) ** (SLOTS // rows) <= MISSED)
    return next(fitting, 1)


def _signatures(size: int, band: int):
    n_bands = SLOTS // band

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for start, stop in text_slices(texts):
                n = stop - start
                rows, hashes = shingle_sets(texts.slice(start, n), size)
                counts = np.bincount(rows, minlength=n)
                digests = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
                for k, digest in enumerate(digests):
                    np.add.at(digest, rows, mix(hashes + np.uint64(k + 1)))
                slots = super_minhash(rows, hashes, n).astype(np.uint64)
                flips = np.bincount(rows * OUTLINE_BITS + (mix(hashes) % np.uint64(OUTLINE_BITS)).astype(np.int64), minlength=n * OUTLINE_BITS)
                outline = np.packbits((flips & 1).astype(bool).reshape(n, -1), axis=1).view(np.int64)
                slots = slots.reshape(n, n_bands, band)
                bands = np.zeros((n, n_bands), np.uint64)
                for k in range(band):
                    bands = mix(bands + slots[:, :, k] + np.uint64(k + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(start, n),
                        pa.array(counts, pa.int64()),
                        *(pa.array(x.view(np.int64)) for x in digests),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(n + 1, dtype=np.int32) * n_bands),
                            pa.array(bands.reshape(-1).view(np.int64)),
                        ),
                        *map(pa.array, outline.T.copy()),
                    ],
                    names=["doc_id", "n_shingles", "digest", "digest2", "bands", *OUTLINE],
                )

    return run


def _similar(size: int, percent: int):
    """Keep pairs whose sets share ``percent`` of their union or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            for start, stop in text_slices(left):
                n = stop - start
                sides = [shingle_sets(x.slice(start, n), size) for x in (left, right)]
                sizes = sum(np.bincount(rows, minlength=n) for rows, _ in sides)
                keys = np.concatenate([(r.astype(np.uint64) << np.uint64(48)) | (h >> np.uint64(16)) for r, h in sides])
                keys.sort()
                both = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(48)
                shared = np.bincount(both.astype(np.int64), minlength=n)
                keep = pa.array(100 * shared >= percent * (sizes - shared))
                yield batch.select([0, 1]).slice(start, n).filter(keep)

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a similarity of ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to) and kept (doc_id = component_id), a row per input row.  Words are
    compared without regard to the case of A-Z.  Null, empty or blank texts have
    no shingles and link with nothing.  Rows that repeat a doc_id count as one
    document that holds the sets of all of them.  A row with a null doc_id can't
    be linked: its component_id is null and it is kept.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = placed(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "texts")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = saved(
        docs.select("doc_id", "text").mapInArrow(
            freeing(_signatures(shingle_words, band_rows(percent))),
            f"doc_id {kind}, n_shingles long, digest long, digest2 long, bands array<long>, "
            + ", ".join(f"{k} long" for k in OUTLINE),
        ),
        "signatures",
    )
    linkable = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = saved(
        linkable.groupBy("digest", "digest2", "n_shingles").agg(
            F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("copies")
        ),
        "classes",
    )
    copies = linkable.join(classes.where("copies > 1"), ["digest", "digest2", "n_shingles"]).select(
        "doc_id", "class_id"
    )
    heads = linkable.join(classes, ["digest", "digest2", "n_shingles"]).where("doc_id = class_id")
    banded = heads.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = banded.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = banded.join(saved(shared.drop("size"), "shared-bands"), ["band", "key"])
    members = saved(members.join(heads.select("doc_id", "n_shingles", *OUTLINE), "doc_id"), "band-members")

    # Only ids are shuffled to find the candidates' texts.
    places = docs.select(*PLACE, "doc_id").join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    texts = docs.join(saved(places.select(*PLACE), "candidates"), PLACE, "left_semi").select("doc_id", "text")
    texts = saved(texts, "candidate-texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left"))
        right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right"))
        both = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
        return both.mapInArrow(freeing(_similar(shingle_words, percent)), both.select("a", "b").schema)

    def apart(groups: DataFrame | None) -> DataFrame:
        """The members, with their groups, of bands that hold more than one group."""
        if groups is None:
            return members.withColumn("component", F.col("doc_id"))
        placed = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
        split = placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        split = saved(split.where("low < high").select("band", "key"), "split-bands")
        return saved(placed.join(split, ["band", "key"]), "apart")

    differing = sum(F.bit_count(F.col(f"a.{k}").bitwiseXOR(F.col(f"b.{k}"))) for k in OUTLINE)
    similar = (
        (F.col("a.band") == F.col("b.band"))
        & (F.col("a.key") == F.col("b.key"))
        & (F.col("a.component") != F.col("b.component"))
        & (differing * (100 + percent) <= (F.col("a.n_shingles") + F.col("b.n_shingles")) * (100 - percent))
    )
    pair = [F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")]

    # In each round a class is compared with one member of each of its bands, the most similar
    # of these.  That joins large groups with work in proportion to their size.
    links = groups = None
    for step in range(STAR_ROUNDS):
        left = apart(groups)
        centre = F.max_by(F.struct("doc_id", "component", "n_shingles", *OUTLINE), F.xxhash64(F.lit(step), "band", "doc_id"))
        centres = saved(left.groupBy("band", "key").agg(centre.alias("b")).select("band", "key", "b.*"), "centres")
        stars = left.alias("a").join(centres.alias("b"), similar).select(*pair, differing.alias("bits"))
        stars = stars.groupBy("a").agg(F.min_by("b", F.struct("bits", "b")).alias("b"))
        found = saved(confirmed(stars), "links")
        links = found if links is None else links.unionByName(found)
        groups = saved(components(links), "groups")

    # What is still apart then: all pairs whose outlines allow it.
    left = apart(groups)
    pairs = left.alias("a").join(left.alias("b"), similar & (F.col("a.doc_id") > F.col("b.doc_id")))
    copy_links = copies.where("doc_id <> class_id").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    links = links.unionByName(confirmed(pairs.select(*pair).distinct())).unionByName(copy_links)
    groups = saved(components(links), "groups")
    return (
        signed.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
