-- Per-region description of the weights.
SELECT hierid, min(ISO) AS ISO, count(*) AS n_segments,
       count(DISTINCT (pix_cent_x, pix_cent_y)) AS n_cells,
       sum(areawt) AS area_total, sum(popwt) AS pop_total,
       coalesce(max(CASE WHEN popwt > 0 THEN 1 ELSE 0 END), 0) = 0 AS needs_backup
FROM segment_weights GROUP BY hierid
