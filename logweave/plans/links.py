"""Link graphs from raw title and adjacency lines.

Pages come from title_lines(file_name, line_no, title): a page's id is its
line number in the concatenation of all title files in file-name byte order.
Links come from link_lines(file_name, line_no, line): a usable line reads
`src: dst dst ...` with decimal ids (leading zeros allowed) separated by runs
of spaces; each target occurrence is a link. A usable line without targets
gives one link row with a null dst, so that its source still counts as having
a line. Unusable lines are set aside, never guessed at.

Scale notes: targets are heavily skewed toward hub pages, so every query that
needs distinct targets or per-target counts aggregates first (the partial
aggregate absorbs the hubs before the shuffle) and joins afterwards on unique
keys. Anti joins run against deduplicated id sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.adjacency import is_usable_link_line, link_source, link_targets
from logweave.operators import reachability
from logweave.operators.numbering import number_across_files
from logweave.operators.relational import distinct_keys, missing_keys, row_count, top_k
from logweave.session import stored

# ---- pages ------------------------------------------------------------------

def number_pages(title_lines: DataFrame) -> DataFrame:
    """Pages (id, title): ids number title lines across files in file-name order, from 1."""
    return number_across_files(title_lines).select("id", "title")


def write_pages(title_lines: DataFrame, path: str) -> None:
    """Write the page table (id, title) as Parquet."""
    number_pages(title_lines).write.mode("overwrite").parquet(path)


def duplicate_titles(title_lines: DataFrame) -> DataFrame:
    """Titles held by at least two pages: title, pages, first_id (exact comparison)."""
    return (number_pages(title_lines).groupBy("title")
            .agg(F.count(F.lit(1)).alias("pages"), F.min("id").alias("first_id"))
            .filter(F.col("pages") > 1))


# ---- adjacency lines ----------------------------------------------------------

def parse_link_lines(link_lines: DataFrame) -> DataFrame:
    """Every line with its parse: file_name, line_no, line, usable, src, dsts (array of BIGINT)."""
    line = F.col("line")
    parsed = link_lines.select("file_name", "line_no", "line", link_targets(line).alias("dsts"))
    return parsed.select("file_name", "line_no", "line",
                         is_usable_link_line(line, F.col("dsts")).alias("usable"),
                         link_source(line).alias("src"), "dsts")


def malformed_link_lines(link_lines: DataFrame) -> DataFrame:
    """Lines that are not `src: dst ...` with ids within BIGINT: file_name, line_no, line."""
    return link_lines.filter(~is_usable_link_line(F.col("line"))).select("file_name", "line_no", "line")


def line_sources(link_lines: DataFrame) -> DataFrame:
    """Distinct src of usable lines, as column `id` (no targets are split unless a range check needs it)."""
    line = F.col("line")
    return link_lines.filter(is_usable_link_line(line)).select(link_source(line).alias("id")).distinct()


def explode_links(adjacency: DataFrame) -> DataFrame:
    """adjacency(src, dsts) as one (src, dst) row per target; a source without targets keeps a null dst."""
    return adjacency.select("src", F.explode_outer("dsts").alias("dst"))


def links(link_lines: DataFrame) -> DataFrame:
    """One (src, dst) row per target occurrence of a usable line; dst null for a line without targets."""
    line = F.col("line")
    usable = link_lines.filter(is_usable_link_line(line))
    return explode_links(usable.select(link_source(line).alias("src"), link_targets(line).alias("dsts")))


def write_links(link_lines: DataFrame, links_path: str, quarantine_path: str) -> None:
    """Write the links table and the quarantine of unusable lines (both Parquet)."""
    links(link_lines).write.mode("overwrite").parquet(links_path)
    malformed_link_lines(link_lines).write.mode("overwrite").parquet(quarantine_path)


def target_ids(link_lines: DataFrame) -> DataFrame:
    """Distinct non-null link targets, as column `dst`."""
    return distinct_keys(links(link_lines).filter(F.col("dst").isNotNull()), ["dst"])


def distinct_links(link_lines: DataFrame) -> DataFrame:
    """Distinct (src, dst) links with a target."""
    return links(link_lines).filter(F.col("dst").isNotNull()).distinct()


# ---- anti joins -------------------------------------------------------------

def pages_without_outlinks(title_lines: DataFrame, link_lines: DataFrame) -> DataFrame:
    """Pages whose id starts no usable line (a line without targets counts as a line)."""
    return missing_keys(number_pages(title_lines), line_sources(link_lines), "id")


def pages_without_inlinks(title_lines: DataFrame, link_lines: DataFrame) -> DataFrame:
    """Pages that no link points to; a self-link counts as an inlink."""
    targets = target_ids(link_lines).withColumnRenamed("dst", "id")
    return missing_keys(number_pages(title_lines), targets, "id")


def count_pages_without_outlinks(title_lines: DataFrame, link_lines: DataFrame) -> DataFrame:
    return row_count(pages_without_outlinks(title_lines, link_lines), "num_pages")


def count_pages_without_inlinks(title_lines: DataFrame, link_lines: DataFrame) -> DataFrame:
    return row_count(pages_without_inlinks(title_lines, link_lines), "num_pages")


def isolated_pages(title_lines: DataFrame, link_lines: DataFrame) -> DataFrame:
    """Pages that start no usable line and are no link's target."""
    touched = (links(link_lines)
               .select(F.explode(F.array_compact(F.array("src", "dst"))).alias("id"))
               .distinct())
    return missing_keys(number_pages(title_lines), touched, "id")


def distinct_link_targets(link_lines: DataFrame) -> DataFrame:
    return target_ids(link_lines)


def attach_titles(ids: DataFrame, pages: DataFrame, id_col: str = "id", title_col: str = "title") -> DataFrame:
    """Inner equi-join of an id table with pages(id, title), naming the title `title_col`."""
    return ids.join(pages.select(F.col("id").alias(id_col), F.col("title").alias(title_col)), id_col)


def titled_links(title_lines: DataFrame, link_lines: DataFrame) -> DataFrame:
    """Distinct links between pages, with both titles."""
    pages = number_pages(title_lines)
    with_src = attach_titles(distinct_links(link_lines), pages, "src", "src_title")
    return attach_titles(with_src, pages, "dst", "dst_title").select("src", "src_title", "dst", "dst_title")


# ---- degrees ----------------------------------------------------------------

def page_out_degrees(link_lines: DataFrame) -> DataFrame:
    """Per source id of a usable line: link_count (repeats counted) and distinct_targets."""
    return (links(link_lines).groupBy("src")
            .agg(F.count("dst").alias("link_count"), F.count_distinct("dst").alias("distinct_targets")))


def page_in_degrees(link_lines: DataFrame) -> DataFrame:
    """Per target id: link_count (repeats counted) and distinct_sources."""
    return (links(link_lines).filter(F.col("dst").isNotNull()).groupBy("dst")
            .agg(F.count(F.lit(1)).alias("link_count"), F.count_distinct("src").alias("distinct_sources")))


def _in_degree(link_lines: DataFrame) -> DataFrame:
    """(id, distinct_sources) for every target id."""
    return (distinct_links(link_lines).groupBy(F.col("dst").alias("id"))
            .agg(F.count(F.lit(1)).alias("distinct_sources")))


def _out_degree(link_lines: DataFrame) -> DataFrame:
    """(id, distinct_targets) for every source id with at least one target."""
    return (distinct_links(link_lines).groupBy(F.col("src").alias("id"))
            .agg(F.count(F.lit(1)).alias("distinct_targets")))


def top_linked_pages(title_lines: DataFrame, link_lines: DataFrame, k: int = 10) -> DataFrame:
    """The k pages with the most distinct linking sources (0 counts), ties by id."""
    ranked = (number_pages(title_lines).join(_in_degree(link_lines), "id", "left")
              .select("id", "title", F.coalesce("distinct_sources", F.lit(0)).alias("distinct_sources")))
    return top_k(ranked, "distinct_sources", k, ["id"])


def top_linking_pages(title_lines: DataFrame, link_lines: DataFrame, k: int = 10) -> DataFrame:
    """The k pages linking to the most distinct targets (titled or not, 0 counts), ties by id."""
    ranked = (number_pages(title_lines).join(_out_degree(link_lines), "id", "left")
              .select("id", "title", F.coalesce("distinct_targets", F.lit(0)).alias("distinct_targets")))
    return top_k(ranked, "distinct_targets", k, ["id"])


def dangling_link_targets(title_lines: DataFrame, link_lines: DataFrame) -> DataFrame:
    """Targets without a page, with link_count and distinct_sources; aggregated before the anti join."""
    pages = number_pages(title_lines).select(F.col("id").alias("dst"))
    return missing_keys(page_in_degrees(link_lines), pages, "dst")


def self_linked_pages(link_lines: DataFrame) -> DataFrame:
    """Sources linking to themselves, with the number of such links."""
    return (links(link_lines).filter(F.col("src") == F.col("dst"))
            .groupBy("src").agg(F.count(F.lit(1)).alias("self_links")))


def reciprocal_links(link_lines: DataFrame) -> DataFrame:
    """Unordered pairs of different ids linked both ways, as page_a < page_b.

    Each distinct link is keyed by its unordered pair and tagged with its
    direction; a pair is reciprocal when both directions occur. One grouping,
    no self join of the link table.
    """
    edges = distinct_links(link_lines).filter(F.col("src") != F.col("dst"))
    keyed = edges.select(F.least("src", "dst").alias("page_a"), F.greatest("src", "dst").alias("page_b"),
                         (F.col("src") < F.col("dst")).alias("forward"))
    return (keyed.groupBy("page_a", "page_b")
            .agg(F.min("forward").alias("lo"), F.max("forward").alias("hi"))
            .filter(F.col("lo") != F.col("hi")).select("page_a", "page_b"))


QUANTILE_ACCURACY = 10000


def approx_in_degree_quantiles(title_lines: DataFrame, link_lines: DataFrame,
                               quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Approximate quantiles of page in-degree (distinct sources, 0 if none).

    percentile_approx keeps a mergeable summary per task with rank error at
    most 1/accuracy of the row count, and returns a value from the data.
    """
    degrees = (number_pages(title_lines).join(_in_degree(link_lines), "id", "left")
               .select(F.coalesce("distinct_sources", F.lit(0)).alias("deg")))
    q = degrees.agg(F.percentile_approx("deg", list(quantiles), QUANTILE_ACCURACY).alias("q"))
    return q.select(F.inline(F.array(*[
        F.struct(F.lit(p).cast("double").alias("quantile"), F.col("q")[i].cast("bigint").alias("value"))
        for i, p in enumerate(quantiles)])))


# ---- profile ----------------------------------------------------------------

PAGE, SOURCE, TARGET = 1, 2, 4


def link_graph_summary(title_lines: DataFrame, link_lines: DataFrame) -> DataFrame:
    """One row: pages, usable/unusable lines, links, distinct links, pages without out/inlinks, dangling targets.

    One pass over each input. Every adjacency line emits tagged rows: its
    usability, an id row flagging its source and each target, and a row per
    link pair; every page emits an id row flagged as a page. One grouping by
    (kind, a, b) merges them (partial per task, so hub targets collapse
    before the shuffle), and a final one-row aggregation reads off all
    figures from the grouped rows.
    """
    line = F.col("line")
    targets = link_targets(line)
    usable = is_usable_link_line(line, targets)
    src = link_source(line)

    def tagged(kind: str, a: Column, b: Column, flag: int) -> Column:
        return F.struct(F.lit(kind).alias("kind"), a.cast("bigint").alias("a"), b.cast("bigint").alias("b"),
                        F.lit(flag).cast("int").alias("flag"))

    per_line = F.when(usable, F.concat(
        F.array(tagged("line", F.lit(1), F.lit(None), 0), tagged("id", src, F.lit(None), SOURCE)),
        F.transform(targets, lambda d: tagged("id", d, F.lit(None), TARGET)),
        F.transform(targets, lambda d: tagged("pair", src, d, 0)),
    )).otherwise(F.array(tagged("line", F.lit(0), F.lit(None), 0)))
    from_lines = link_lines.select(F.inline(per_line))
    from_pages = number_pages(title_lines).select(F.inline(F.array(tagged("id", F.col("id"), F.lit(None), PAGE))))
    grouped = (from_lines.unionByName(from_pages).groupBy("kind", "a", "b")
               .agg(F.bit_or("flag").alias("flags"), F.count(F.lit(1)).alias("n")))

    kind, flags = F.col("kind"), F.col("flags")

    def has(bit: int) -> Column:
        return (flags.bitwiseAND(F.lit(bit))) != 0

    figures = {
        "pages": F.count_if((kind == "id") & has(PAGE)),
        "usable_lines": F.sum(F.when((kind == "line") & (F.col("a") == 1), F.col("n")).otherwise(0)),
        "unusable_lines": F.sum(F.when((kind == "line") & (F.col("a") == 0), F.col("n")).otherwise(0)),
        "links": F.sum(F.when(kind == "pair", F.col("n")).otherwise(0)),
        "distinct_links": F.count_if(kind == "pair"),
        "pages_without_outlinks": F.count_if((kind == "id") & has(PAGE) & ~has(SOURCE)),
        "pages_without_inlinks": F.count_if((kind == "id") & has(PAGE) & ~has(TARGET)),
        "dangling_targets": F.count_if((kind == "id") & has(TARGET) & ~has(PAGE)),
    }
    return grouped.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in figures.items()])


# ---- the titled graph ---------------------------------------------------------

def titled_graph(title_lines: DataFrame, link_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices(id), edges(src, dst)): all pages, and distinct links with both ends pages."""
    pages = number_pages(title_lines).select("id")
    edges = (distinct_links(link_lines)
             .join(pages.select(F.col("id").alias("src")), "src", "left_semi")
             .join(pages.select(F.col("id").alias("dst")), "dst", "left_semi")
             .select("src", "dst"))
    return pages, edges


PAIRS_PER_TASK = 1_000_000


def related_pages(title_lines: DataFrame, link_lines: DataFrame, k: int = 10) -> DataFrame:
    """For every page, the k others most alike in who links to them: id, related_id, rank, common_sources, similarity.

    The similarity of two pages is the number of pages linking to both over the
    number linking to either; ties go to the smaller id. Each linking page lists
    its targets from the least to the most linked, and every target gets the rest
    of the list behind it. So all common sources of a pair meet at its less linked
    page, and no hub gathers its many partners. With one common source, a page
    needs the other only if fewer than k further targets stand before it in that
    list, as those are more alike; pairs that neither page needs end there. Tasks
    are as many as keep their pairs in memory.
    """
    _, edges = titled_graph(title_lines, link_lines)
    edges = stored(edges, "links")
    n = F.col("n")
    total, last_id, pairs = (edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"), F.max("dst").alias("last"))
                             .agg(F.sum("n"), F.max("last"), F.sum(n.cast("double") * (n - 1) / 2)).first())
    tasks = 1 + int((pairs or 0) / PAIRS_PER_TASK)

    # One number holds how many pages link to a page, and its id, and sorts by both.
    step = (last_id or 0) + 1
    number = "bigint" if ((total or 0) + 1) * step < 2 ** 63 else "decimal(38,0)"
    step = F.lit(str(step)).cast(number)
    sources = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    pages = edges.join(sources, "dst").select("src", (n.cast(number) * step + F.col("dst")).cast(number).alias("page"))
    lists = (pages.repartition(tasks, "src").groupBy("src").agg(F.sort_array(F.collect_list("page")).alias("pages"))
             .select("pages", F.posexplode("pages").alias("before_a", "a"))
             .filter(F.col("before_a") + 1 < F.size("pages"))
             .select("a", "before_a", F.slice("pages", F.col("before_a") + 2, F.size("pages")).alias("rest")))
    pairs = (lists.repartition(tasks, "a").select("a", "before_a", F.posexplode("rest").alias("between", "b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"), F.min("before_a").alias("before_a"),
                                    F.min(F.col("before_a") + F.col("between")).alias("before_b")))

    of_a, of_b = (F.call_function("div", F.col(page), step) for page in ("a", "b"))
    either = of_a + of_b - F.col("common")
    scored = pairs.select(*[(F.col(page) % step).cast("bigint").alias(page) for page in ("a", "b")],
                          "common", "before_a", "before_b", (F.col("common") / either).alias("similarity"))
    both_ways = scored.select(F.inline(F.array(*[
        F.struct(F.col(a).alias("id"), F.col(b).alias("related_id"), "common", "similarity",
                 ((F.col("common") > 1) | (F.col(f"before_{b}") < k)).alias("needed"))
        for a, b in (("a", "b"), ("b", "a"))]))).filter("needed")
    best = Window.partitionBy("id").orderBy(F.col("similarity").desc(), "related_id")
    return (both_ways.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("id", "related_id", "rank", F.col("common").alias("common_sources"), "similarity"))


def strongly_connected_components(title_lines: DataFrame, link_lines: DataFrame) -> DataFrame:
    """Pages that all reach each other by links: id, component (the smallest id among them), has_exit, has_entry.

    has_exit and has_entry say whether any link leads out of the component or into it.
    """
    pages, edges = titled_graph(title_lines, link_lines)
    edges = stored(edges, "links")
    components = stored(reachability.strongly_connected_components(pages, edges), "components")
    name = lambda end: components.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component"))
    between = edges.join(name("src"), "src").join(name("dst"), "dst").filter("src_component <> dst_component")
    sides = between.select(F.inline(F.array(
        F.struct(F.col("src_component").alias("component"), F.lit(True).alias("exit"), F.lit(False).alias("entry")),
        F.struct(F.col("dst_component").alias("component"), F.lit(False).alias("exit"), F.lit(True).alias("entry")))))
    open_sides = sides.groupBy("component").agg(F.max("exit").alias("has_exit"), F.max("entry").alias("has_entry"))
    return components.join(open_sides, "component", "left").select(
        "id", "component", *[F.coalesce(side, F.lit(False)).alias(side) for side in ("has_exit", "has_entry")])


def pages_reachable_counts(title_lines: DataFrame, link_lines: DataFrame) -> DataFrame:
    """About how many pages a reader can reach from every page, itself included: id, reachable_pages.

    The standard error is 1.6 %, and small numbers are exact.
    """
    pages, edges = titled_graph(title_lines, link_lines)
    edges = stored(edges, "links")
    components = reachability.strongly_connected_components(pages, edges)
    return reachability.reachable_counts(pages, edges, components).withColumnRenamed("reachable", "reachable_pages")
