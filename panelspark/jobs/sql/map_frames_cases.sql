SELECT * FROM case_fact_frames WHERE contains(measure, 'cases')
