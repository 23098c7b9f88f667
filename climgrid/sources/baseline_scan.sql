-- Baseline fields exactly as stored.
SELECT baseline_model, season, lat, lon, tas FROM baseline_grid
