WITH observed AS (
    SELECT run_date, unnest(['recency', 'frequency', 'monetary']) AS feature,
           unnest([recency, frequency, monetary]) AS x
    FROM segment_exports
), baseline AS (
    SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS place,
           count(*) OVER (PARTITION BY feature) AS n
    FROM observed
    WHERE run_date = (SELECT min(run_date) FROM segment_exports)
), grids AS (
    SELECT feature, list(DISTINCT x) AS edges
    FROM baseline
    WHERE place IN [(n * j + 9) // 10 FOR j IN range(1, 10)]
    GROUP BY feature
), later AS (
    FROM observed WHERE run_date > (SELECT min(run_date) FROM segment_exports)
), sides AS (
    SELECT run_date, feature, x, 1 AS is_new FROM later
    UNION ALL
    SELECT run_date, feature, x, 0 FROM baseline, (SELECT DISTINCT run_date FROM later)
), gaps AS (
    SELECT run_date, feature,
           abs(sum(is_new) OVER (series ORDER BY x) / sum(is_new) OVER series
               - sum(1 - is_new) OVER (series ORDER BY x) / sum(1 - is_new) OVER series) AS gap
    FROM sides
    WINDOW series AS (PARTITION BY run_date, feature)
), bins AS (
    SELECT run_date, feature, bin, 1 + count(*) FILTER (is_new = 1) AS n_new,
           1 + count(*) FILTER (is_new = 0) AS n_old
    FROM (SELECT run_date, feature, unnest(range(len(edges) + 1)) AS bin
          FROM grids, (SELECT DISTINCT run_date FROM later))
    LEFT JOIN (SELECT *, len([edge FOR edge IN edges IF edge < x]) AS bin
               FROM sides JOIN grids USING (feature))
        USING (run_date, feature, bin)
    GROUP BY ALL
), shares AS (
    SELECT run_date, feature,
           n_new / sum(n_new) OVER series AS p, n_old / sum(n_old) OVER series AS q
    FROM bins
    WINDOW series AS (PARTITION BY run_date, feature)
)
SELECT *
FROM (SELECT run_date, feature, count(*)::INT AS n_bins, sum((p - q) * ln(p / q)) AS psi
      FROM shares GROUP BY ALL)
JOIN (SELECT run_date, feature, max(gap) AS max_gap FROM gaps GROUP BY ALL)
    USING (run_date, feature)
