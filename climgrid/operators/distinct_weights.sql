-- Weights without exact repeated rows.
SELECT DISTINCT * FROM segment_weights
