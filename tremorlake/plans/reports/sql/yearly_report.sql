-- uses: year_events as chosen, headlines
SELECT * FROM headlines
