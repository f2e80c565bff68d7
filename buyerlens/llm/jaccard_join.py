"""An exact Jaccard self-join on word shingles, using T-occurrence search over posting lists.

1. Deduplicate identical sets and prune those with too few shared shingles to meet the threshold.
2. Sort the remaining sets by minimum shingle to co-locate similar ones, and partition them into
   cells of bounded size. Each cell has its own inverted index, which is searched with DivideSkip.
3. Apply prefix filtering: two linked sets must share one of their shortest posting lists, so a set
   probes only the cells that appear in those lists.

Connected components do not need every link. The first pass probes each cell with its own sets and
one leader per posting list, which connects a cluster of near duplicates in linear time. In the
second pass, only sets outside a list's largest component probe that list, and each probe skips
candidates that are already in its component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from buyerlens.llm.columns import row_key
from buyerlens.llm.components import connected_components
from buyerlens.llm.divide_skip import IndexCell, ShingleSet
from buyerlens.llm.shingle_lists import build_inverted_index
from buyerlens.operators.joins import lookup_join, sparse_join
from buyerlens.session import shuffle_partitions
from buyerlens.sources.workspace import checkpoint

# A cell holds at most 2 ** 8 sets and 2 ** 19 postings, unless a single set exceeds that limit.
_CELL_SET_BITS, _CELL_POSTING_BITS = 8, 19
_LINKS_PER_BATCH = 10_000

# (cell id, whether the set is a probe from another cell, component label, shingle set)
_CellMember = tuple[int, bool, int, ShingleSet]


def find_similar_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles`` and ``component_id``.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by the
    distinct shingles of its full text; a text shorter than ``shingle_words`` yields one shingle.
    Two documents are linked if their Jaccard similarity is at least ``min_percent`` percent, and
    ``component_id`` is the minimum id in the connected component. Shingles are compared by their
    64-bit hashes.

    Null, empty or blank text has no shingles and no links. Every row is a separate document,
    including duplicate rows and rows with duplicate ids. Null ids are ignored when taking the
    minimum. Empty input gives empty output, and other columns are ignored.
    """
    rows = _with_group_representative(
        documents, shingle_words, min_percent, id_column, text_column
    )
    component_id = coalesce("first.doc_id", "doc_id").alias("component_id")
    return rows.select("doc_id", col("size").alias("n_shingles"), component_id)


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each linked pair of distinct sets once, as ``left_id``, ``right_id`` and ``jaccard``.

    A set is identified by its minimum document id, and ``count_links`` maps documents to sets.
    Other semantics match ``find_similar_groups``. The output is quadratic in the size of a
    near-duplicate cluster, so prefer that function when only the groups are needed.
    """
    rows, posting_lists = build_inverted_index(
        documents, shingle_words, id_column, text_column
    )
    sets = _candidate_sets(rows, posting_lists, min_percent)
    links = _find_all_links(sets, min_percent)

    set_ids = (
        rows.groupBy("digest").agg(F.min("doc_id").alias("id")).join(sets, "digest")
    )
    for side in "ab":
        endpoints = set_ids.select("node", "id", "size").toDF(
            side, f"{side}_id", f"{side}_size"
        )
        links = links.join(endpoints, side)
    return links.selectExpr(
        "if(a_id <= b_id, a_id, b_id) AS left_id",
        "if(a_id <= b_id, b_id, a_id) AS right_id",
        "overlap / (a_size + b_size - overlap) AS jaccard",
    )


def count_links(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, ``set_id`` and number of linked documents, ``n_links``.

    ``set_id`` is the minimum id with the same shingles, as in ``find_similar_pairs``. Documents
    with identical sets are counted without generating pairs. A text without words keeps its own id
    and has no links. Other semantics match ``find_similar_groups``.
    """
    rows, posting_lists = build_inverted_index(
        documents, shingle_words, id_column, text_column
    )
    sets = _candidate_sets(rows, posting_lists, min_percent)
    set_counts = checkpoint(
        rows.filter(col("size") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("n_rows"))
    )
    nodes = sets.select("node", "digest")
    symmetric_links = _find_all_links(sets, min_percent).selectExpr(
        "stack(2, a, b, b, a) AS (node, other)"
    )
    neighbour_counts = set_counts.join(nodes, "digest").selectExpr(
        "node AS other", "n_rows"
    )
    similar_counts = (
        lookup_join(symmetric_links, neighbour_counts, ["other"])
        .groupBy("node")
        .agg(F.sum("n_rows").alias("n"))
    )
    link_counts = (
        set_counts.join(similar_counts.join(nodes, "node"), "digest", "left")
        .select(
            "digest", "set_id", (col("n_rows") - 1 + zeroifnull("n")).alias("n_links")
        )
        .filter(col("n_links") > 0)
    )
    members = lookup_join(
        rows.select("doc_id", "digest"), link_counts, ["digest"], "left", stored=True
    )
    return members.select(
        "doc_id",
        coalesce("set_id", "doc_id").alias("set_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each ``find_similar_groups`` group.

    Rows are returned unchanged. Ties on id are broken by text hash; if the text also matches, an
    arbitrary one of the tied rows is kept.
    """
    rows = _with_group_representative(
        documents, shingle_words, min_percent, id_column, text_column
    )
    duplicate_keys = (
        rows.filter(col("first").isNotNull())
        .groupBy("key", (col("key") == col("first.key")).alias("stays_once"))
        .count()
        .filter(~col("stays_once") | (col("count") > 1))
    )
    key = row_key(id_column, text_column).alias("key")
    keyed = documents.select(key, struct("*").alias("row"))
    flagged = sparse_join(keyed, duplicate_keys, ["key"])
    deduplicated = flagged.filter("stays_once").dropDuplicates(["key"])
    return (
        flagged.filter(col("stays_once").isNull()).union(deduplicated).select("row.*")
    )


def _with_group_representative(
    documents: DataFrame,
    shingle_words: int,
    min_percent: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row with its group representative, ``first``, which is null for singletons."""
    rows, posting_lists = build_inverted_index(
        documents, shingle_words, id_column, text_column
    )
    sets = _candidate_sets(rows, posting_lists, min_percent)
    labels = _label_components(sets, min_percent).join(
        sets.select("node", "digest"), "node"
    )

    representative = F.min(
        struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    )
    duplicate_sets = checkpoint(
        rows.filter(col("size") > 0)
        .groupBy("digest")
        .agg(representative.alias("first"), count("*").alias("n_rows"))
        .join(labels, "digest", "left")
        .filter((col("n_rows") > 1) | col("label").isNotNull())
    )
    linked = duplicate_sets.filter(col("label").isNotNull())
    representatives = linked.groupBy("label").agg(F.min("first").alias("first"))
    linked = lookup_join(linked.drop("first"), representatives, ["label"], stored=True)
    grouped = (
        duplicate_sets.filter(col("label").isNull())
        .unionByName(linked)
        .select("digest", "first")
    )
    return lookup_join(rows.drop("groups"), grouped, ["digest"], "left", stored=True)


def _candidate_sets(
    rows: DataFrame, posting_lists: DataFrame, min_percent: int
) -> DataFrame:
    """Return distinct candidate sets with ``node``, ``cell``, ``digest``, ``size`` and ``shared``.

    The ``list`` and ``weight`` arrays hold each set's posting lists in a consistent global order,
    shortest first.
    """
    distinct_sets = (
        rows.filter(size("groups") > 0)
        .groupBy("digest", "size", "least_shingle")
        .agg(F.min("groups").alias("groups"))
    )
    weighted_lists = (
        posting_lists.repartition("group")
        .groupBy("group", "length", "list")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            collect_list(struct("length", "list", "weight")).alias("lists"),
            F.sum("weight"),
        )
        .toDF("group", "lists", "shared")
    )
    sets = (
        distinct_sets.withColumn("group", explode("groups"))
        .join(weighted_lists, "group")
        .groupBy("digest", "size", "least_shingle")
        .agg(
            flatten(collect_list("lists")).alias("lists"),
            F.sum("shared").alias("shared"),
        )
        .filter(100 * col("shared") >= min_percent * col("size"))
        .withColumn("lists", sort_array("lists"))
        .select(
            "digest", "size", "shared", "least_shingle", "lists.list", "lists.weight"
        )
        .repartitionByRange("least_shingle", "digest")
        .sortWithinPartitions("least_shingle", "digest")
        .withColumn("node", monotonically_increasing_id())
    )
    available_bits = f"{_CELL_POSTING_BITS} - int(ceil(log2(size(list))))"
    cell_bits = f"greatest(0, least({_CELL_SET_BITS}, {available_bits}))"
    return checkpoint(
        sets.withColumn(
            "cell", expr(f"shiftright(node, {cell_bits}) * 16 + {cell_bits}")
        )
    )


def _prefix_postings(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's postings for the lists that could be the first it shares with a match.

    If a list is the first shared one, the overlap is at most ``rest``, the total weight from that
    list onward. This gives ``reach``, an upper bound on the size of the matching set.
    """
    # Every list has a weight of at least 1, which bounds the prefix length.
    prefix_length = expr(f"int(shared - {min_percent} * size div 100) + 1")
    prefix = arrays_zip(
        *(F.slice(name, 1, prefix_length).alias(name) for name in ("list", "weight"))
    )
    cumulative_weight = F.sum("entry.weight").over(
        Window.partitionBy("node").orderBy("place")
    )
    postings = (
        sets.select(
            "node", "cell", "size", "shared", posexplode(prefix).alias("place", "entry")
        )
        .withColumn("rest", col("shared") - cumulative_weight + col("entry.weight"))
        .filter(100 * col("rest") >= min_percent * col("size"))
        .withColumn(
            "reach", expr(f"rest * {100 + min_percent} div {min_percent} - size")
        )
    )
    return checkpoint(postings.select("entry.list", "node", "cell", "size", "reach"))


def _route_probes_to_cells(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Route probes to cells where a shared list passes the size filter and has another label."""
    cell_stats = postings.groupBy("list", "cell").agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
    )
    return (
        lookup_join(probes.withColumnRenamed("cell", "home"), cell_stats, ["list"])
        .filter(
            "least_size <= reach AND size <= most_reach AND NOT label <=> only_label"
        )
        .select("node", "home", "cell")
    )


def _find_all_links(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each link once, as nodes ``a`` and ``b`` and their ``overlap``."""
    sets = sets.withColumn("label", col("node"))
    postings = _prefix_postings(sets, min_percent).withColumn("label", col("node"))
    routes = _route_probes_to_cells(postings, postings).filter(
        col("cell") > col("home")
    )
    return _search(sets, routes, min_percent, at_home=True, every_link=True)


def _label_components(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the connected component ``label`` of each linked ``node``."""
    postings = _prefix_postings(sets, min_percent)

    leader_rank = struct(col("reach") / col("size"), "node", col("cell").alias("home"))
    cell_leaders = checkpoint(
        postings.groupBy("list", "cell").agg(F.max(leader_rank).alias("best"))
    )
    list_leaders = cell_leaders.groupBy("list").agg(
        F.max("best").alias("leader"), count("*").alias("n")
    )
    leader_routes = lookup_join(
        cell_leaders, list_leaders.filter("n > 1"), ["list"], stored=True
    )
    leader_routes = leader_routes.select("leader.node", "leader.home", "cell")
    singletons = sets.withColumn("label", col("node"))
    labels = connected_components(
        _search(singletons, leader_routes, min_percent, at_home=True)
    )

    def with_labels(df: DataFrame) -> DataFrame:
        return df.join(labels, "node", "left").withColumn(
            "label", coalesce("label", "node")
        )

    postings = checkpoint(with_labels(postings))
    largest_components = (
        postings.groupBy("list", "label")
        .count()
        .groupBy("list")
        .agg(
            F.max(struct("count", "label")).label.alias("largest"),
            count("*").alias("n"),
        )
    )
    mixed_postings = lookup_join(
        postings, largest_components.filter("n > 1"), ["list"], stored=True
    )
    probes = mixed_postings.filter(col("label") != col("largest"))
    routes = checkpoint(
        _route_probes_to_cells(probes, mixed_postings).filter(
            col("cell") != col("home")
        )
    )
    if not routes.count():
        return labels
    links = _search(with_labels(sets), routes, min_percent, at_home=False)
    return connected_components(links.select("a", "b").union(labels))


def _search(
    sets: DataFrame,
    routes: DataFrame,
    min_percent: int,
    at_home: bool,
    every_link: bool = False,
) -> DataFrame:
    """Search the cells and return links between labels ``a`` and ``b`` with their ``overlap``.

    Each task holds one cell in memory at a time and streams its probes. With ``at_home``, each cell
    is also self-joined. Unless ``every_link`` is set, only links that merge components are emitted.
    """
    remote_routes = routes.filter(col("cell") != col("home")).select("node", "cell")
    remote_routes = checkpoint(
        remote_routes.distinct().withColumn("visiting", lit(True))
    )
    probe_sets = sets.drop("cell").join(
        remote_routes.select("node").distinct(), "node", "left_semi"
    )
    remote_probes = lookup_join(remote_routes, probe_sets, ["node"], stored=True)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = groupby(_read_sets(batches), itemgetter(0))
        links = chain.from_iterable(
            _search_cell(rows, min_percent, at_home, every_link) for _, rows in cells
        )
        while link_batch := list(islice(links, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(link_batch, np.int64).T), names=["a", "b", "overlap"]
            )

    return (
        remote_probes.unionByName(sets.withColumn("visiting", lit(False)))
        .select("cell", "visiting", "node", "label", "size", "list", "weight")
        .repartition(shuffle_partitions(sets.sparkSession), "cell")
        .sortWithinPartitions("cell", "visiting", "label", "node")
        .mapInArrow(search_partition, "a long, b long, overlap long")
    )


def _read_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[_CellMember]:
    for batch in batches:
        offsets = np.cumsum(batch["list"].value_lengths().to_numpy())[:-1]
        arrays = [
            np.split(batch[name].flatten().to_numpy(), offsets)
            for name in ("list", "weight")
        ]
        sets = map(ShingleSet, batch["size"].to_pylist(), *arrays)
        yield from zip(
            *(batch[name].to_pylist() for name in ("cell", "visiting", "label")), sets
        )


def _search_cell(
    members: Iterable[_CellMember], min_percent: int, at_home: bool, every_link: bool
) -> Iterator[tuple[int, int, int]]:
    """Search one cell. Its own sets must precede probes from other cells in ``members``.

    Remote probes run first, because a leader among them may connect the whole cell at once.
    """
    role_groups = groupby(members, itemgetter(1))
    _, _, labels, sets = zip(*next(role_groups)[1])
    _, remote_probes = next(role_groups, (True, ()))
    if not at_home and not remote_probes:
        return
    cell = IndexCell(sets, min_percent)
    components = np.array(labels)

    local_probes = zip(range(1, len(sets)), labels, sets) if at_home else ()
    for start, label, query in chain(
        ((0, *probe[2:]) for probe in remote_probes), local_probes
    ):
        query_component = components[start - 1] if start else label
        candidate_mask = components != query_component
        candidate_mask[:start] = False
        if not candidate_mask.any():
            continue
        for match_index, overlap in cell.search(query, candidate_mask):
            yield label, labels[match_index], overlap
            if not every_link:
                merge_mask = components == components[match_index]
                components[merge_mask], candidate_mask[merge_mask] = (
                    query_component,
                    False,
                )
