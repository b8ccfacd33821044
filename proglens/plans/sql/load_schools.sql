SELECT school_id, district_id, trim(regexp_replace(school_name, '\s+', ' ', 'g')) AS school_name,
       trim(regexp_replace(district_name, '\s+', ' ', 'g')) AS district_name, school_type, is_charter, open_date, close_date,
       coalesce(open_date <= DATE '2018-08-15' AND (close_date IS NULL OR close_date > DATE '2019-06-30'), false) AS open_2019
FROM schools
