-- The first score follows the export rule and the second the analysis rule.
SELECT
    *,
    coalesce(wms_qty + waiting_qty, 0) AS physical_qty,
    coalesce(wms_qty, 0) + waiting_qty AS counted_qty,
    counted_qty - cms_qty AS gap_qty,
    scores[1] AS accuracy,
    scores[2] AS analysis_accuracy
FROM (
    SELECT *, list_transform([coalesce(wms_qty + waiting_qty, 0), coalesce(wms_qty, 0) + waiting_qty], lambda held: CASE
        WHEN cms_qty = held AND cms_qty >= 0 THEN 100
        WHEN least(cms_qty, held) <= 0 THEN 0
        ELSE least(printf('%.1f', least(cms_qty, held) / greatest(cms_qty, held) * 100)::DOUBLE, 99.9)
    END) AS scores
    FROM stock_history
)
