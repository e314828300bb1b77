-- Cost versions that can never apply, overlap an earlier one or follow a gap.
WITH usable AS (
    SELECT *, max(coalesce(end_date, TIMESTAMP '9999-12-31')) OVER (
        PARTITION BY product_id ORDER BY start_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered
    FROM product_cost_history
    WHERE start_date <= coalesce(end_date, start_date)
)
SELECT product_id, start_date, end_date, 'no_start' AS issue, NULL::INT AS gap_days
FROM product_cost_history WHERE start_date IS NULL
UNION ALL
SELECT product_id, start_date, end_date, 'backwards', NULL FROM product_cost_history WHERE end_date < start_date
UNION ALL
SELECT product_id, start_date, end_date, 'overlap', NULL FROM usable WHERE start_date <= covered
UNION ALL
SELECT product_id, start_date, end_date, 'gap', (start_date::DATE - covered::DATE - 1)::INT
FROM usable WHERE start_date::DATE - covered::DATE > 1
