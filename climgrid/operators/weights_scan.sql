-- Weights as stored, each row with its first problem.
SELECT *, CASE
    WHEN pix_cent_x IS NULL OR pix_cent_y IS NULL THEN 'no_cell'
    WHEN hierid IS NULL OR trim(hierid) = '' OR ISO IS NULL OR trim(ISO) = '' THEN 'no_region'
    WHEN areawt IS NULL OR CAST(areawt AS VARCHAR) IN ('nan', '-nan') OR areawt < 0 THEN 'bad_area' END AS problem
FROM segment_weights
