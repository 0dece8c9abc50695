SELECT cicid, count(*) AS row_count,
       count(DISTINCT (cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, depdate, i94mode, i94addr, i94visa, occup,
                       biryear, gender, admnum, airline, fltno, visatype, dtadfile)) AS distinct_rows,
       count(DISTINCT i94yr) AS years, count(DISTINCT (i94yr, i94mon)) FILTER (WHERE i94yr IS NOT NULL AND i94mon IS NOT NULL) AS months
FROM arrival_records WHERE cicid IS NOT NULL GROUP BY cicid HAVING count(*) > 1
