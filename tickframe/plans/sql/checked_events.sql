-- Bar events (control notices removed) with the first failed check, or NULL.
SELECT *,
       CASE WHEN s IS NULL OR sym IS NULL OR o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL
                THEN 'missing_field'
            WHEN NOT (isfinite(o) AND isfinite(h) AND isfinite(l) AND isfinite(c))
                THEN 'not_finite'
            WHEN h < l THEN 'high_below_low' END AS reject_reason
FROM ({decoded}) d
WHERE NOT (sym IS NULL AND s IS NULL)
