"""Test cluster label alignment across successive runs."""

from datetime import date
from itertools import pairwise

import pandas as pd

from buyerlens.operators.runs import align_labels
from buyerlens.schemas import SEGMENT_EXPORTS
from buyerlens.sources.workspace import create_local_dataframe
from tests.support import assert_same_rows, parametrize_results

JANUARY, MARCH, MAY = (date(2023, month, 1) for month in (1, 3, 5))


def test_align_labels_tracks_relabeled_clusters_and_breaks_ties_by_lowest_label(spark):
    clusters_by_run = {
        JANUARY: {0: [1, 2, 3, 4], 1: [5, 6]},
        MARCH: {0: [5, 6], 1: [1, 2], 2: [3, 4]},
        MAY: {0: [3, 4], 1: [5], 2: [9], 3: [5]},
    }
    rows = [
        (customer_id, 1, 1, 1.0, f"group {label}", label, run_date)
        for run_date, clusters in clusters_by_run.items()
        for label, members in clusters.items()
        for customer_id in members
    ]
    assert_same_rows(
        align_labels(create_local_dataframe(spark, rows, SEGMENT_EXPORTS)).collect(),
        [
            (JANUARY, 0, None, 0, JANUARY, 0),
            (JANUARY, 1, None, 0, JANUARY, 1),
            (MARCH, 0, 1, 2, JANUARY, 1),
            (MARCH, 1, 0, 2, JANUARY, 0),
            (MARCH, 2, None, 0, MARCH, 2),
            (MAY, 0, 2, 2, MARCH, 2),
            (MAY, 1, 0, 1, JANUARY, 1),
            (MAY, 2, None, 0, MAY, 2),
            (MAY, 3, None, 0, MAY, 3),
        ],
    )


@parametrize_results("align_cluster_labels", "small", "awkward")
def test_alignment_equals_greedy_matching_by_largest_overlap(result):
    exports = result.sql("FROM segment_exports")
    labels = exports.pivot_table("prediction", "customer_id", "run_date", aggfunc="min")
    expected = []
    for prev_run, curr_run in pairwise(labels.columns):
        overlaps = pd.crosstab(labels[prev_run], labels[curr_run])
        while overlaps.any(axis=None):
            old, new = overlaps.stack().idxmax()
            expected.append(
                (curr_run.date(), int(new), int(old), int(overlaps.at[old, new]))
            )
            overlaps = overlaps.drop(index=old, columns=new)
    assert_same_rows([row[:4] for row in result.rows if row.n_shared], expected)
    assert len(result.rows) == exports.groupby(["run_date", "prediction"]).ngroups
