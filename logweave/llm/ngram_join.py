"""Exact similarity join on word shingles: link documents whose shingle sets nearly agree.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least `percent` / 100. No link is missed, and no group of copies is
expanded into pairs:

1. Documents with the same set collapse into one class before any comparison.
2. Sets are banded by size. Within a band the hash space is cut into more tiles
   than two similar sets can have differences, so two similar sets must hold
   exactly the same shingles in at least one tile. Classes that agree in a tile
   are compared; everything else is ruled out without a look.
3. Classes that agree with the same leading class form one block. In a block,
   hashed bitmaps bound each pair's overlap from above (each differing bit
   proves a differing shingle), and only pairs that stay within reach are
   settled by intersecting their sorted shingle arrays.
4. A block returns a spanning set of links, fewer than it has members.
5. A large block is dealt over several tasks, each with the leading class. Classes
   that link to the leader there belong together already, so only the others are
   compared across tasks: the work grows with the number of near copies, not its square.

Sets are compared by 64-bit hashes of their shingles, and classes are named by
64-bit hashes of their sets. Rows are named by a 64-bit hash of their id and text,
since an id alone may stand on several texts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.graph import connected_components
from logweave.session import checkpoint_root

MIX = np.uint64(0x9E3779B97F4A7C15)
MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)

#: Smallest set size of each band; sizes in a band differ by less than the square root of two.
BAND_STARTS = sorted({int(np.ceil(2 ** (b / 2))) for b in range(80)})

#: A block with more classes or shingles than this is compared in several tasks.
BLOCK_CLASSES, BLOCK_SHINGLES = 2_000, 1_500_000

#: Bitmaps have about four bits for each shingle, up to this many.
MAX_BITMAP_BITS = 1 << 14


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the `width`-word shingles of `text`.

    Only A-Z is lower-cased, and words are separated by ASCII white space. A
    text of fewer words is one shingle; a null text or one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, "u8")
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    used = min(width, len(words))
    shingles = np.full(len(words) - used + 1, np.uint64(used))
    for i in range(used):
        shingles = shingles * MIX2 + hashed[i:i + len(shingles)]
    shingles = np.sort(_mixed(shingles))
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name of the set, as a signed integer."""
    total = np.add.reduce(_mixed(shingles + MIX2), dtype="u8") + np.uint64(len(shingles))
    return int(_mixed(np.array([total], "u8")).view("i8")[0])


def tile_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of the tiles under which this set has to meet every similar set.

    Sets x and y with similarity p/100 differ in at most (|x|+|y|)(100-p)/(100+p)
    shingles. Take the first tile, in hash order, that both fill alike: every
    tile before it that x fills holds a difference, so it is among x's first
    (differences + 1) filled tiles, and likewise for y. A set that fills too few
    tiles for that argument returns all of its tiles, empty ones included.
    """
    size = len(shingles)
    largest = size * 100 // percent
    sums = np.concatenate((np.zeros(1, "u8"), np.cumsum(shingles, dtype="u8")))
    found = []
    for band in range(bisect_right(BAND_STARTS, size) - 1, bisect_right(BAND_STARTS, largest)):
        top = BAND_STARTS[band + 1] - 1
        most = 2 * top * (100 - percent) // (100 + percent)
        if most == 0:
            continue  # only equal sets are similar, and those share a class already
        tiles = most + 1 + most // 6
        tile_of = ((shingles >> np.uint64(32)) * np.uint64(tiles)) >> np.uint64(32)
        edges = np.searchsorted(tile_of, np.arange(tiles + 1, dtype="u8"))
        own = (size + min(top, largest)) * (100 - percent) // (100 + percent)
        wanted = np.flatnonzero(edges[1:] > edges[:-1])
        wanted = wanted[:own + 1] if len(wanted) > own else np.arange(tiles)
        content = sums[edges[wanted + 1]] - sums[edges[wanted]]
        place = (wanted.astype("u8") + np.uint64(1)) * MIX2 + np.uint64(band)
        found.append(_mixed(_mixed(content) + place))
    return np.concatenate(found).view("i8") if found else np.zeros(0, "i8")


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for text in batch.column(1):
                shingles = shingle_hashes(text.as_py(), width)
                sizes.append(len(shingles))
                keys.append(set_key(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
                ["id", "name", "size", "key"])
    return run


def _tile_rows(width: int, percent: int):
    """Tile signatures of each set; copies within a batch are written once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, keys, tiles, waiting = set(), [], [], 0
            for text in batch.column(0):
                shingles = shingle_hashes(text.as_py(), width)
                if not len(shingles) or (key := set_key(shingles)) in seen:
                    continue
                seen.add(key)
                tiles.append(tile_signatures(shingles, percent))
                keys.append(np.full(len(tiles[-1]), key))
                waiting += len(tiles[-1])
                if waiting > 200_000:
                    yield _tile_batch(keys, tiles)
                    keys, tiles, waiting = [], [], 0
            if keys:
                yield _tile_batch(keys, tiles)
    return run


def _tile_batch(keys: list[np.ndarray], tiles: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(tiles), pa.int64()), pa.array(np.concatenate(keys), pa.int64())], ["tile", "key"])


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 64-bit words for each set; a shingle sets one bit."""
    bits = min(MAX_BITMAP_BITS, 1 << max(6, int(4 * max(map(len, sets)) - 1).bit_length()))
    maps = np.zeros((len(sets), bits), bool)
    for row, shingles in zip(maps, sets):
        row[(shingles % np.uint64(bits)).astype("i8")] = True
    return np.packbits(maps, axis=1).view("u8")


def similar_pairs(sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """A spanning set of links among `sets` (as positions): linked sets end up connected, no others.

    With `sides`, only pairs from different sides are compared.
    """
    if len(sets) < 2:
        return []
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    maps = _bitmaps([sets[i] for i in order])
    group = np.arange(len(sets))  # the class each set belongs to so far
    found = []
    for i in range(len(order) - 1):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        near = np.arange(i + 1, end)
        near = near[group[near] != group[i]]
        if sides is not None:
            near = near[sides[order[near]] != sides[order[i]]]
        differing = np.bitwise_count(maps[near] ^ maps[i]).sum(axis=1, dtype="i8")
        both = sizes[near] + sizes[i]
        near = near[(both - differing) * (100 + percent) >= 2 * percent * both]
        for j in near:
            if group[j] == group[i]:
                continue
            a, b = sets[order[i]], sets[order[j]]
            shared = len(a) + len(b) - len(_union(a, b))
            if 100 * shared >= percent * (len(a) + len(b) - shared):
                found.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]
    return found


def _union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    merged = np.sort(np.concatenate((a, b)), kind="stable")
    return merged[np.concatenate(([True], merged[1:] != merged[:-1]))]


def _linked_to(start: int, n: int, links: list[tuple[int, int]]) -> np.ndarray:
    """Which of `n` positions are linked to `start`, directly or through others."""
    group = np.arange(n)
    for a, b in links:
        group[group == group[b]] = group[a]
    return group == group[start]


def _block_links(width: int, percent: int):
    """Links within a part of a block, or between two parts.

    Where the block is dealt over tasks, a class that its leader doesn't reach also gives a row, marked `apart`.
    """
    def run(block: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_hashes(text, width) for text in block["text"]]
        # Should two rows share a name, only the text of the class asked for counts.
        kept = [i for i, (s, key) in enumerate(zip(sets, block["key"])) if len(s) and set_key(s) == key]
        sides = None if block["low"].iat[0] == block["high"].iat[0] else block["part"].to_numpy()[kept]
        keys = block["key"].to_numpy()[kept]
        links = similar_pairs([sets[i] for i in kept], percent, sides)
        leader, apart = block["leader"].iat[0], []
        if block["dealt"].iat[0]:
            place = np.flatnonzero(keys == leader)
            apart = keys[~_linked_to(place[0], len(keys), links)] if len(place) else keys
        return pd.DataFrame({"leader": leader, "src": np.array([*(keys[a] for a, _ in links), *apart], "i8"),
                             "dst": np.array([*(keys[b] for _, b in links), *apart], "i8"),
                             "apart": np.arange(len(links) + len(apart)) >= len(links)})
    return run


def _parts() -> Column:
    """Tasks that a group of classes is dealt over."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int")


def _compared(blocks: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    return (blocks.join(texts.select("name", "text"), "name").groupBy("leader", "low", "high")
            .applyInPandas(_block_links(width, percent), "leader bigint, src bigint, dst bigint, apart boolean").checkpoint())


def _class_links(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(src, dst) links that connect all similar classes among the `members` (leader, key, size, name) of each leader.

    First every class meets its leader and the classes of its own part. Those that the
    leader doesn't reach there are then compared with all others of the leader.
    """
    parts = members.groupBy("leader").agg(_parts().alias("parts")).checkpoint()  # stored, so that joins can split a leader
    own = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)  # the leader is in all of them
    blocks = (members.join(parts, "leader")
              .select("name", "key", "leader", (F.col("parts") > 1).alias("dealt"),
                      F.explode(F.when(F.col("key") == F.col("leader"), every).otherwise(F.array(own))).alias("part"))
              .withColumns({"low": F.col("part"), "high": F.col("part")}))
    found = _compared(blocks, texts, width, percent)
    links, apart = found.filter("not apart").select("src", "dst"), found.filter("apart")
    if apart.isEmpty():
        return links.distinct()

    # Parts of classes apart from their leader come first; each of them meets every part.
    apart = apart.select("leader", F.col("src").alias("key"), "apart").distinct()
    split = members.join(apart.select("leader").distinct(), "leader", "left_semi").join(apart, ["leader", "key"], "left")
    split = split.withColumn("apart", F.coalesce("apart", F.lit(False))).checkpoint()
    sizes = split.groupBy("leader", "apart").agg(_parts().alias("parts"))
    first = F.coalesce(F.max(F.when(F.col("apart"), F.col("parts"))), F.lit(0))
    sizes = sizes.groupBy("leader").agg(first.alias("first"), (F.sum("parts").cast("int") - first).alias("others")).checkpoint()
    hashed = F.xxhash64("key")
    part = F.when(F.col("apart"), F.pmod(hashed, F.col("first"))).otherwise(F.col("first") + F.pmod(hashed, F.col("others")))
    meets = F.when(F.col("apart"), F.col("first") + F.col("others")).otherwise(F.col("first"))
    blocks = (split.join(sizes, "leader").withColumn("part", part.cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), meets - 1)))
              .select("name", "key", "leader", F.lit(False).alias("dealt"), "part",
                      F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    return links.union(_compared(blocks, texts, width, percent).select("src", "dst")).distinct()


def _row_name(id_: Column, text: Column) -> Column:
    return F.xxhash64(id_.cast("bigint"), text)


def _grouped_rows(docs: DataFrame, width: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Per row of `docs`: id, name, size, and `first`, the id and name of the row with its component's smallest id.

    `first` is null for a row without shingles.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
                        _row_name(F.col(id_col), F.col(text_col)).alias("name"))
    prints = texts.mapInArrow(_fingerprints(width), "id bigint, name bigint, size bigint, key bigint").checkpoint()
    row = F.struct(F.isnull("id").alias("unnamed"), "id", "name")  # rows without an id come last
    classes = (prints.filter("key is not null").groupBy("key")
               .agg(F.min(row).alias("row"), F.min("size").alias("size")).checkpoint())

    alike = Window.partitionBy("tile")
    members = (texts.select("text").mapInArrow(_tile_rows(width, percent), "tile bigint, key bigint")
               .withColumns({"leader": F.min("key").over(alike), "last": F.max("key").over(alike)})
               .filter("leader <> last").select("leader", "key").distinct()
               .join(classes.select("key", "size", "row.name"), "key").checkpoint())
    links = _class_links(members, texts, width, percent).checkpoint()

    linked = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = connected_components(linked, links).withColumnRenamed("id", "key")
    grouped = classes.join(groups, "key").select("key", "component", "row").checkpoint()
    lowest = grouped.groupBy("component").agg(F.min("row").alias("lowest")).checkpoint()
    lowest = grouped.join(lowest, "component").select("key", "lowest")
    named = classes.join(lowest, "key", "left").select("key", F.coalesce("lowest", "row").alias("first")).checkpoint()
    return prints.join(named, "key", "left").select("id", "name", "size", "first")


def shingle_components(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per row of `docs`: its id, n_shingles, and component_id, the smallest id it reaches by links.

    Ids are integers. A null, empty or blank text has no shingles, links with
    nothing and is its own component. Repeated rows are returned as often as
    they occur, and different texts under one id link each for itself; an empty
    table gives an empty result. Other columns are not read, so their names do
    not matter.
    """
    return _grouped_rows(docs, width, percent, id_col, text_col).select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("first.id", "id").alias("component_id"))


def keep_one_per_component(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One row of `docs` for each group linked directly or through others, that of the smallest id.

    Rows without shingles all stay. Of rows that agree in id and text, one stays.
    """
    rows = (_grouped_rows(docs, width, percent, id_col, text_col).filter("first is not null")
            .select("name", F.col("first.name").alias("first")).checkpoint())
    name = _row_name(docs[id_col], docs[text_col])
    left_out = rows.filter("name <> first").select("name")
    repeated = rows.filter("name = first").groupBy("name").count().filter("count > 1").select("name").checkpoint()
    if repeated.isEmpty():
        return docs.join(left_out, name == left_out["name"], "left_anti")

    # Only stored tags tell copies of a row apart.
    copies = docs.join(repeated, name == repeated["name"], "left_semi").select(
        F.struct("*").alias("row"), name.alias("name"), F.monotonically_increasing_id().alias("tag")).checkpoint()
    tags = copies.groupBy("name").agg(F.min("tag").alias("tag")).select("tag")
    left_out = left_out.union(repeated)
    return docs.join(left_out, name == left_out["name"], "left_anti").union(
        copies.join(tags, "tag", "left_semi").select("row.*"))
