-- The latest gaming day delivered by the machine feed: the default "as of" date of the jobs.
SELECT max(make_date(year, month, day)) AS as_of FROM device_day
