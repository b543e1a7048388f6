SELECT c.date + 2 AS date, dayname(c.date + 2) AS day_of_week
FROM calendar_dates c
WHERE c.date + 2 >= DATE '2020-09-09'
