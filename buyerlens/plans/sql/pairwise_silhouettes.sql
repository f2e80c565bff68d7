-- The silhouette of every row of "points" (id, run, prediction, point), from all pairs of rows.
WITH means AS (
    SELECT p.id, p.prediction, q.prediction AS cluster,
           avg(pow(p.point[1] - q.point[1], 2) + pow(p.point[2] - q.point[2], 2)
               + pow(p.point[3] - q.point[3], 2)) FILTER (p.id <> q.id) AS distance
    FROM points AS p JOIN points AS q USING (run)
    GROUP BY ALL
), nearest AS (
    SELECT id,
           min(distance) FILTER (cluster = prediction) AS a,
           min(distance) FILTER (cluster <> prediction) AS b,
           first(cluster ORDER BY distance, cluster) FILTER (cluster <> prediction)
               AS nearer_cluster
    FROM means
    GROUP BY id
)
SELECT *,
       CASE WHEN b IS NULL THEN NULL
            WHEN a IS NULL OR greatest(a, b) = 0 THEN 0
            ELSE (b - a) / greatest(a, b)
       END AS score
FROM points JOIN nearest USING (id)
