"""Every query as a job of (spark, folder): read the raw tables from `folder`, return the result.

`folder` holds the raw tables as Parquet (visit_log, title_lines, link_lines,
listener_messages; see logweave.sources.tables). The command line
(`python -m logweave`) runs these by name and writes or shows the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import communities, graph
from logweave.plans import aliases, archive, links, listener, model, visits
from logweave.session import run_folder, stored
from logweave.sources.tables import read_table


def _visit_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_log")


# ---- visitor log ------------------------------------------------------------

def ingest_visit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write visitor-record lines as named columns, and those too short apart; return the written table.

    Like all ingest jobs, it writes to a new folder under the checkpoint root.
    """
    out = run_folder(spark, "visits")
    visits.write_visits(_visit_log(spark, folder), f"{out}/visits", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/visits")


def visit_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Take all release files into a new archive, which holds every record once; return what it holds."""
    path = run_folder(spark, "visit_archive")
    archive.take_in_releases(_visit_log(spark, folder), path)
    return archive.read_visit_archive(spark, path)


def malformed_visit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor-record lines too short to name a visitee, with their field count."""
    return visits.malformed_visit_lines(_visit_log(spark, folder))


def top_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent exact visitor names (last, first, middle)."""
    return visits.top_visitors(_visit_log(spark, folder))


def top_visitees(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent exact visitee names (last, first)."""
    return visits.top_visitees(_visit_log(spark, folder))


def top_visitor_visitee_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent exact visitor-visitee pairs."""
    return visits.top_visitor_visitee_pairs(_visit_log(spark, folder))


def visitor_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Line count of every exact visitor name."""
    return visits.visitor_visit_counts(_visit_log(spark, folder))


def visitee_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Line count of every exact visitee name."""
    return visits.visitee_visit_counts(_visit_log(spark, folder))


def visitor_visitee_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Line count of every exact visitor-visitee pair."""
    return visits.visitor_visitee_pair_counts(_visit_log(spark, folder))


def top_visitees_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent visitees after folding case, surrounding white space and NFC form."""
    return visits.top_visitees_normalized(_visit_log(spark, folder))


def top_visitors_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent visitors after folding case, surrounding white space and NFC form."""
    return visits.top_visitors_normalized(_visit_log(spark, folder))


def top_visitors_of_top_visitees(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent visitors of each of the ten most frequent visitees."""
    return visits.top_visitors_of_top_visitees(_visit_log(spark, folder))


def distinct_visitors_per_visitee(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and distinct visitor names of every visitee."""
    return visits.distinct_visitors_per_visitee(_visit_log(spark, folder))


def approx_distinct_visitors_per_visitee(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the distinct visitor names of every visitee."""
    return visits.approx_distinct_visitors_per_visitee(_visit_log(spark, folder))


def approx_top_visitees(spark: SparkSession, folder: str) -> DataFrame:
    """Visitees with at least 1% of all lines, found with bounded-memory summaries."""
    return visits.approx_top_visitees(_visit_log(spark, folder))


def visitee_daily_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per visitee and arrival day."""
    return visits.visitee_daily_visits(_visit_log(spark, folder))


def peak_visitors_inside_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The most visitors inside at the same time on each day."""
    return visits.peak_visitors_inside_per_day(_visit_log(spark, folder))


def duplicate_visit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor-record lines that occur more than once, with their first occurrence."""
    return visits.duplicate_visit_lines(_visit_log(spark, folder))


# ---- link graph ---------------------------------------------------------------

def _titles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "title_lines")


def _link_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_lines")


def ingest_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages (id, title), numbered across title files in file-name order; return the written table."""
    return stored(links.number_pages(_titles(spark, folder)), "pages")


def ingest_links(spark: SparkSession, folder: str) -> DataFrame:
    """Write one (src, dst) row per target of every usable adjacency line, and unusable lines apart."""
    out = run_folder(spark, "links")
    links.write_links(_link_lines(spark, folder), f"{out}/links", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/links")


def malformed_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacency lines that cannot be read as a source id and target ids."""
    return links.malformed_link_lines(_link_lines(spark, folder))


def pages_without_outlinks(spark: SparkSession, folder: str) -> DataFrame:
    """Pages whose id starts no usable adjacency line."""
    return links.pages_without_outlinks(_titles(spark, folder), _link_lines(spark, folder))


def pages_without_inlinks(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that no link points to."""
    return links.pages_without_inlinks(_titles(spark, folder), _link_lines(spark, folder))


def count_pages_without_outlinks(spark: SparkSession, folder: str) -> DataFrame:
    """The number of pages whose id starts no usable adjacency line."""
    return links.count_pages_without_outlinks(_titles(spark, folder), _link_lines(spark, folder))


def count_pages_without_inlinks(spark: SparkSession, folder: str) -> DataFrame:
    """The number of pages that no link points to."""
    return links.count_pages_without_inlinks(_titles(spark, folder), _link_lines(spark, folder))


def isolated_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with neither an adjacency line nor an incoming link."""
    return links.isolated_pages(_titles(spark, folder), _link_lines(spark, folder))


def distinct_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct link target id, titled or not."""
    return links.distinct_link_targets(_link_lines(spark, folder))


def titled_links(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct links between pages, with both titles."""
    return links.titled_links(_titles(spark, folder), _link_lines(spark, folder))


def link_graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of pages, lines, links and missing links."""
    return links.link_graph_summary(_titles(spark, folder), _link_lines(spark, folder))


def page_out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Links and distinct targets of every source id."""
    return links.page_out_degrees(_link_lines(spark, folder))


def page_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Links and distinct sources of every target id."""
    return links.page_in_degrees(_link_lines(spark, folder))


def top_linked_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten pages linked from the most distinct sources."""
    return links.top_linked_pages(_titles(spark, folder), _link_lines(spark, folder))


def top_linking_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten pages linking to the most distinct targets."""
    return links.top_linking_pages(_titles(spark, folder), _link_lines(spark, folder))


def dangling_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets without a page, with how often they are linked."""
    return links.dangling_link_targets(_titles(spark, folder), _link_lines(spark, folder))


def self_linked_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Source ids that link to themselves."""
    return links.self_linked_pages(_link_lines(spark, folder))


def reciprocal_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different ids linked both ways."""
    return links.reciprocal_links(_link_lines(spark, folder))


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles held by more than one page."""
    return links.duplicate_titles(_titles(spark, folder))


def approx_in_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of page in-degree."""
    return links.approx_in_degree_quantiles(_titles(spark, folder), _link_lines(spark, folder))


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every page over distinct links between pages."""
    vertices, edges = links.titled_graph(_titles(spark, folder), _link_lines(spark, folder))
    return graph.pagerank(vertices, edges.filter("src != dst"))


def weakly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's component (smallest page id in it), link direction ignored."""
    vertices, edges = links.titled_graph(_titles(spark, folder), _link_lines(spark, folder))
    return graph.connected_components(vertices, edges)


def strongly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of pages that all reach each other by links, and whether links lead in or out."""
    return links.strongly_connected_components(_titles(spark, folder), _link_lines(spark, folder))


def pages_reachable_counts(spark: SparkSession, folder: str) -> DataFrame:
    """About how many pages can be reached from every page."""
    return links.pages_reachable_counts(_titles(spark, folder), _link_lines(spark, folder))


def page_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Pages grouped into communities that link mostly among themselves."""
    return communities.communities(*links.titled_graph(_titles(spark, folder), _link_lines(spark, folder)))


def page_triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles of linked pages around every page, and how closely its neighbours are linked."""
    return graph.triangle_counts(*links.titled_graph(_titles(spark, folder), _link_lines(spark, folder)))


def related_pages(spark: SparkSession, folder: str) -> DataFrame:
    """For every page, the ten pages most often linked together with it."""
    return links.related_pages(_titles(spark, folder), _link_lines(spark, folder))


def hop_distance_from_first_page(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest link hops from page 1 to every page reachable from it."""
    vertices, edges = links.titled_graph(_titles(spark, folder), _link_lines(spark, folder))
    return graph.hop_distances(vertices, edges, start=1)


# ---- listener events ------------------------------------------------------------

def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listener_messages")


def ingest_listener_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flat events table, one row per message, and unparseable messages apart; return the events."""
    out = run_folder(spark, "events")
    listener.write_listener_events(_messages(spark, folder), f"{out}/events", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/events")


def malformed_listener_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose value is null or not one JSON object."""
    return listener.malformed_listener_messages(_messages(spark, folder))


def application_count(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose event is exactly the application start."""
    return listener.application_count(_messages(spark, folder))


def application_count_substring(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose raw text mentions the application-start event name."""
    return listener.application_count_substring(_messages(spark, folder))


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per event type, the eleven standard types shown at zero."""
    return listener.event_type_counts(_messages(spark, folder))


def running_task_count(spark: SparkSession, folder: str) -> DataFrame:
    """Task starts minus task ends."""
    return listener.running_task_count(_messages(spark, folder))


def average_task_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated mean duration of all ended tasks."""
    return listener.average_task_duration(_messages(spark, folder))


def tasks_longer_than_average(spark: SparkSession, folder: str) -> DataFrame:
    """Every ended task slower than the mean of all ended tasks."""
    return listener.tasks_longer_than_average(_messages(spark, folder))


def task_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Duration of every ended task with both times."""
    return listener.task_durations(_messages(spark, folder))


def stage_task_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Task ends, failures, mean and maximum duration per application and stage."""
    return listener.stage_task_summary(_messages(spark, folder))


def tasks_longer_than_stage_average(spark: SparkSession, folder: str) -> DataFrame:
    """Ended tasks slower than the mean of their own application and stage."""
    return listener.tasks_longer_than_stage_average(_messages(spark, folder))


def running_tasks_per_application(spark: SparkSession, folder: str) -> DataFrame:
    """Task starts minus task ends per application."""
    return listener.running_tasks_per_application(_messages(spark, folder))


def event_type_counts_per_application(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per application and event type."""
    return listener.event_type_counts_per_application(_messages(spark, folder))


def application_runtimes(spark: SparkSession, folder: str) -> DataFrame:
    """Start, end and run time of every announced application."""
    return listener.application_runtimes(_messages(spark, folder))


def unfinished_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks that started and never ended."""
    return listener.unfinished_tasks(_messages(spark, folder))


def task_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Ended tasks per end reason."""
    return listener.task_failure_reasons(_messages(spark, folder))


def executor_host_task_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Task ends, failures and total task time per host."""
    return listener.executor_host_task_summary(_messages(spark, folder))


def task_time_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Task ends and total task time of the applications that each user started."""
    return listener.task_time_per_user(_messages(spark, folder))


def executor_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each executor's core time that was spent running tasks."""
    return listener.executor_utilization(_messages(spark, folder))


def job_task_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run time of every job, and the tasks, failures and task time of its stages."""
    return listener.job_task_summary(_messages(spark, folder))


def approx_task_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile task durations."""
    return listener.approx_task_duration_percentiles(_messages(spark, folder))


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered more than once (equal key and value)."""
    return listener.duplicate_messages(_messages(spark, folder))


def task_end_counts_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Task ends per UTC minute of finish time."""
    return listener.task_end_counts_per_minute(_messages(spark, folder))


def message_counts_per_application(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per producing application (message key)."""
    return listener.message_counts_per_application(_messages(spark, folder))


def task_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every ended task with its learned expected duration and a slow flag."""
    return model.task_duration_model(_messages(spark, folder))


def visitee_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every visitee name with the person it means, and that person's visits under all names."""
    return aliases.visitee_alias_groups(_visit_log(spark, folder))


def visitor_companions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of visitors who were with the same visitee at the same time on several days."""
    return visits.visitor_companions(_visit_log(spark, folder))


def application_idle_time(spark: SparkSession, folder: str) -> DataFrame:
    """How long each application held the cluster without running any task."""
    return listener.application_idle_time(_messages(spark, folder))


def overdue_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks that still run beyond their stage's mean duration, as of the latest message."""
    return listener.overdue_tasks(_messages(spark, folder))
