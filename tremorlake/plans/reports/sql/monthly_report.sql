-- uses: month_events as chosen, headlines
SELECT strftime(peak_time, '%B-%Y') AS period_label, * FROM headlines
