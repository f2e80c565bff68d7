SELECT customer_id,
       (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score,
       concat(r_score, f_score, m_score) AS rfm_cell
FROM ${customer_rfm}
