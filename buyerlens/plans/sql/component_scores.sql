-- The log score of every saved component for each customer in the table or CTE named "measures".
-- The covariance [a b c; b d e; c e f] is inverted through its cofactors.
WITH terms AS (
    SELECT customer_id, k, component::INT AS component, weight,
           ln(1 + recency) - centre[1] AS x, ln(1 + frequency) - centre[2] AS y,
           ln(1 + monetary) - centre[3] AS z,
           covariance[1] AS a, covariance[2] AS b, covariance[3] AS c,
           covariance[5] AS d, covariance[6] AS e, covariance[9] AS f,
           a * (d * f - e * e) - b * (b * f - c * e) + c * (b * e - c * d) AS determinant
    FROM measures, saved_mixtures
)
SELECT customer_id, k, component,
       (x * x * (d * f - e * e) + y * y * (a * f - c * c) + z * z * (a * d - b * b)
        + 2 * x * y * (c * e - b * f) + 2 * x * z * (b * e - c * d) + 2 * y * z * (b * c - a * e))
           / determinant AS squared,
       ln(weight) - (squared + ln(determinant) + 3 * ln(2 * pi())) / 2 AS log_score
FROM terms
