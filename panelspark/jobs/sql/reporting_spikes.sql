SELECT
    day.country_code,
    day.date_reported,
    day.new_cases,
    count(other.new_cases)::INTEGER AS neighbours,
    median(other.new_cases::DOUBLE) AS neighbour_median
FROM clean_cases day
CROSS JOIN range(-7, 8) shifts(shift)
JOIN clean_cases other
    ON other.country_code = day.country_code AND other.date_reported = day.date_reported + shift::INTEGER
WHERE shift <> 0
GROUP BY day.country_code, day.date_reported, day.new_cases
HAVING neighbours >= 8 AND day.new_cases > 3 * neighbour_median + 10
