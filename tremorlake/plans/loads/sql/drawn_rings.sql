-- uses: region_dimension_load
SELECT region AS name, ring FROM region_dimension_load
