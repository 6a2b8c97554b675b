SELECT * FROM vaccination_file_lines WHERE NOT contains(location_key, '_')
