SELECT client_id, open_codes, closed_codes, interchange_rate, data_start_date, cohort_start FROM params
