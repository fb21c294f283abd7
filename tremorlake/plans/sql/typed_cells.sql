-- uses: read_cells
-- The rows of the table "cells" that have a time and a latitude, as events.
SELECT * FROM read_cells WHERE date_time IS NOT NULL AND lat IS NOT NULL
