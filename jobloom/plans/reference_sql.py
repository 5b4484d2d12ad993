r"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is one query over views named after the input tables
(``raw_postings``, ``city_list``, ``pay_history``, ``board_pay_history``,
``search_counts``, ``job_pages``, ``glyph_map``). The test suite runs them in DuckDB and compares
the Spark jobs with them. They restate the rules independently of the Spark
code: place and pay normalization, the id hashes and every report.
"""

# Loaded postings (nulls as ''), the city lookup, normalized places and pay,
# normalized postings and the three warehouse tables.
_WAREHOUSE = r"""
WITH rp AS (
    SELECT COALESCE(company_category, '') AS company_category,
           COALESCE(company_description, '') AS company_description,
           COALESCE(company_location, '') AS company_location,
           COALESCE(company_name, '') AS company_name,
           COALESCE(company_scale, '') AS company_scale,
           COALESCE(company_tags, '') AS company_tags,
           COALESCE(dead_line, '') AS dead_line,
           COALESCE(details_url, '') AS details_url,
           COALESCE(job_academic, '') AS job_academic,
           COALESCE(job_date, '') AS job_date,
           COALESCE(job_detail, '') AS job_detail,
           COALESCE(job_good_list, '') AS job_good_list,
           COALESCE(job_graduates, '') AS job_graduates,
           COALESCE(job_money, '') AS job_money,
           COALESCE(job_position, '') AS job_position,
           COALESCE(job_time, '') AS job_time,
           COALESCE(job_type, '') AS job_type,
           COALESCE(job_week, '') AS job_week,
           COALESCE(new_job_name, '') AS new_job_name,
           COALESCE(profile_requirement, '') AS profile_requirement,
           COALESCE(staff_amount, '') AS staff_amount,
           crawled_at
    FROM raw_postings
),
lk AS (
    SELECT city, province, city_id FROM (
        SELECT name AS city, parentname AS province, id_int AS city_id,
               row_number() OVER (PARTITION BY name
                                  ORDER BY (id_int IS NOT NULL) DESC, id_int DESC NULLS LAST, id DESC) AS rn
        FROM (SELECT *, CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS INTEGER) END AS id_int
              FROM city_list WHERE name IS NOT NULL AND parentname IS NOT NULL)
    ) WHERE rn = 1
),
pl AS (
    SELECT place, replace(CASE WHEN len(pieces) > 0 THEN pieces[-1] ELSE '' END, '市', '') AS piece
    FROM (SELECT place, list_filter(string_split_regex(place, '[，/]'), lambda x: x <> '') AS pieces
          FROM (SELECT company_location AS place FROM rp UNION SELECT job_position FROM rp))
),
pn AS (
    SELECT pl.place,
           CASE WHEN NOT regexp_full_match(pl.piece, '[\x{4e00}-\x{9fa5}]+') THEN '全国/全区'
                WHEN lk.province IS NOT NULL THEN lk.province || '/' || pl.piece
                ELSE pl.piece || '/全区' END AS location
    FROM pl LEFT JOIN lk ON pl.piece = lk.city
),
pay_parts AS (
    SELECT job_money,
           regexp_matches(job_money, '([0-9]+k?)(-[0-9]+k?)?/([天月])') AS ok,
           regexp_extract(job_money, '([0-9]+k?)(-[0-9]+k?)?/([天月])', 1) AS lo_t,
           regexp_extract(job_money, '([0-9]+k?)(-[0-9]+k?)?/([天月])', 2) AS hi_p,
           regexp_extract(job_money, '([0-9]+k?)(-[0-9]+k?)?/([天月])', 3) AS per
    FROM (SELECT DISTINCT job_money FROM rp)
),
pay_vals AS (
    SELECT job_money, ok, lo_t, CASE WHEN hi_p = '' THEN lo_t ELSE substr(hi_p, 2) END AS hi_t,
           CASE WHEN per = '天' THEN CAST(22 AS FLOAT) ELSE CAST(1 AS FLOAT) END AS f
    FROM pay_parts
),
pay AS (
    SELECT job_money,
           CASE WHEN ok THEN printf('%.1fK-%.1fK/月',
               round(CAST(CAST(CAST(
                   CASE WHEN lo_t LIKE '%k' THEN TRY_CAST(regexp_extract(lo_t, '[0-9]+') AS FLOAT) * CAST(1000 AS FLOAT)
                        ELSE TRY_CAST(regexp_extract(lo_t, '[0-9]+') AS FLOAT) END * f AS DOUBLE) / 1000 AS FLOAT) AS DOUBLE), 1),
               round(CAST(CAST(CAST(
                   CASE WHEN hi_t LIKE '%k' THEN TRY_CAST(regexp_extract(hi_t, '[0-9]+') AS FLOAT) * CAST(1000 AS FLOAT)
                        ELSE TRY_CAST(regexp_extract(hi_t, '[0-9]+') AS FLOAT) END * f AS DOUBLE) / 1000 AS FLOAT) AS DOUBLE), 1))
           ELSE '薪资面议' END AS salary
    FROM pay_vals
),
np AS (
    SELECT rp.company_category, rp.company_description, c.location AS company_location, rp.company_name,
           rp.company_scale, rp.company_tags, rp.dead_line, rp.details_url, rp.job_academic, rp.job_date,
           rp.job_detail, rp.job_good_list, rp.job_graduates, rp.job_money, j.location AS job_position,
           rp.job_time, rp.job_type, rp.job_week, rp.new_job_name, rp.profile_requirement, rp.staff_amount,
           rp.crawled_at, pay.salary, CASE WHEN rp.job_type = 'intern' THEN 0 ELSE 1 END AS work_nature
    FROM rp JOIN pn c ON rp.company_location = c.place
            JOIN pn j ON rp.job_position = j.place
            JOIN pay ON rp.job_money = pay.job_money
),
co AS (
    SELECT md5(to_json(['company', company_name, company_description, company_category, company_location])) AS company_id,
           company_name, company_description AS company_info, company_category AS industry_type,
           company_location AS location
    FROM (SELECT DISTINCT company_name, company_description, company_category, company_location FROM np)
),
jb AS (
    SELECT md5(to_json(['job', company_id, company_name, new_job_name, job_detail, job_position,
                        CAST(work_nature AS VARCHAR), details_url])) AS job_id,
           company_id, company_name, new_job_name AS job_name, '' AS job_type, job_detail AS job_desc,
           job_position AS location, work_nature, 'jobsite.example' AS origin, details_url AS origin_url
    FROM (SELECT DISTINCT md5(to_json(['company', company_name, company_description, company_category, company_location])) AS company_id,
                 company_name, new_job_name, job_detail, job_position, work_nature, details_url FROM np)
),
pt AS (
    SELECT job_detail, new_job_name, job_position, company_name, salary,
           CASE WHEN regexp_full_match(job_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_STRPTIME(job_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(job_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_STRPTIME(job_date, '%Y-%m-%d') END AS create_dt
    FROM np
),
sa AS (
    SELECT md5(to_json(['salary', job_id, salary, CAST(create_dt AS VARCHAR)])) AS salary_id,
           job_id, salary, 0 AS sup, 0 AS non_sup, create_dt
    FROM (SELECT DISTINCT jb.job_id, pt.salary, pt.create_dt
          FROM pt JOIN jb ON jb.job_desc = pt.job_detail AND jb.job_name = pt.new_job_name
                         AND jb.location = pt.job_position AND jb.company_name = pt.company_name)
)
"""

CITY_LOOKUP_SQL = _WAREHOUSE + "SELECT city, province, city_id FROM lk"

LOADED_RAW_POSTINGS_SQL = _WAREHOUSE + "SELECT * FROM rp"

TYPED_CITY_LIST_SQL = r"""
SELECT CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS INTEGER) END AS id, name,
       CASE WHEN regexp_full_match(parentid, '[+-]?[0-9]+') THEN TRY_CAST(parentid AS INTEGER) END AS parentid,
       parentname, areacode, zipcode,
       CASE WHEN regexp_full_match(depth, '[+-]?[0-9]+') THEN TRY_CAST(depth AS INTEGER) END AS depth
FROM city_list
"""

TYPED_PAY_HISTORY_SQL = r"""
SELECT job_type, job_name,
       CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year, salary
FROM pay_history
"""

PLACE_NORMALIZATION_SQL = _WAREHOUSE + "SELECT place, location FROM pn"

PAY_NORMALIZATION_SQL = _WAREHOUSE + "SELECT job_money, salary FROM pay"

NORMALIZED_POSTINGS_SQL = _WAREHOUSE + "SELECT * FROM np"

COMPANIES_SQL = _WAREHOUSE + "SELECT * FROM co"

JOBS_SQL = _WAREHOUSE + "SELECT * FROM jb"

SALARIES_SQL = _WAREHOUSE + "SELECT * FROM sa"

WIDE_SALARY_TABLE_SQL = _WAREHOUSE + """
SELECT sa.salary_id, sa.job_id, jb.company_id, co.company_name, co.industry_type, co.location AS company_location,
       jb.job_name, jb.location AS job_location, jb.work_nature, sa.salary, sa.create_dt
FROM sa JOIN jb ON sa.job_id = jb.job_id JOIN co ON jb.company_id = co.company_id
"""

COMPANY_COUNT_SQL = _WAREHOUSE + "SELECT CAST(count(DISTINCT company_id) AS BIGINT) AS total_count FROM co"

MULTI_BRANCH_COMPANIES_SQL = _WAREHOUSE + """
SELECT company_name, CAST(count(*) AS BIGINT) AS counts FROM co GROUP BY company_name HAVING count(*) >= 2
ORDER BY counts DESC, company_name
"""

TOP_INDUSTRIES_SQL = _WAREHOUSE + """
SELECT md5(to_json(['industry', industry_type])) AS industry_id, industry_type, CAST(count(*) AS BIGINT) AS count
FROM co GROUP BY industry_type ORDER BY count DESC, industry_type LIMIT 10
"""

COMPANIES_BY_CITY_SQL = _WAREHOUSE + """
SELECT location AS city, CAST(count(*) AS BIGINT) AS com_count FROM co GROUP BY location ORDER BY com_count DESC, city
"""

JOB_COUNT_SQL = _WAREHOUSE + "SELECT CAST(count(DISTINCT job_id) AS BIGINT) AS counts FROM jb"

MULTI_JOB_COMPANIES_SQL = _WAREHOUSE + """
SELECT company_id, company_name, CAST(count(*) AS BIGINT) AS counts FROM jb GROUP BY company_id, company_name
HAVING count(*) >= 2 ORDER BY counts DESC, company_name, company_id
"""

TOP_JOB_TITLES_SQL = _WAREHOUSE + """
SELECT job_name, counts, CAST(dense_rank() OVER (ORDER BY counts DESC) AS INTEGER) AS ranks FROM (
    SELECT job_name, CAST(count(*) AS BIGINT) AS counts FROM jb GROUP BY job_name ORDER BY counts DESC, job_name LIMIT 10
) ORDER BY counts DESC, job_name
"""

COLOCATED_JOB_COUNT_SQL = _WAREHOUSE + """
SELECT CAST(count(*) AS BIGINT) AS counts FROM jb JOIN co ON jb.company_id = co.company_id AND jb.location = co.location
"""

TOP_JOB_CITIES_SQL = _WAREHOUSE + """
SELECT location, counts,
       CAST(floor((counts * 2000 + total) / (2 * total)) AS DOUBLE) / 1000 AS percentage,
       CAST(dense_rank() OVER (ORDER BY counts DESC) AS INTEGER) AS ranks
FROM (SELECT location, CAST(count(DISTINCT job_id) AS BIGINT) AS counts FROM jb GROUP BY location
      ORDER BY counts DESC, location LIMIT 3),
     (SELECT count(DISTINCT job_id) AS total FROM jb)
ORDER BY counts DESC, location
"""

TOP_SALARY_BANDS_SQL = _WAREHOUSE + """
SELECT salary, counts, CAST(dense_rank() OVER (ORDER BY counts DESC) AS INTEGER) AS ranks FROM (
    SELECT salary, CAST(count(DISTINCT job_id) AS BIGINT) AS counts FROM sa GROUP BY salary
    ORDER BY counts DESC, salary LIMIT 5
) ORDER BY counts DESC, salary
"""

POSTINGS_BY_MONTH_SQL = _WAREHOUSE + """
SELECT month_id, counts,
       CAST(floor((counts * 2000 + total) / (2 * total)) AS DOUBLE) / 1000 AS percentage,
       CAST(dense_rank() OVER (ORDER BY counts DESC) AS INTEGER) AS ranks
FROM (SELECT CAST(month(create_dt) AS VARCHAR) || '月' AS month_id, CAST(count(DISTINCT salary_id) AS BIGINT) AS counts
      FROM sa GROUP BY 1),
     (SELECT count(DISTINCT salary_id) AS total FROM sa)
ORDER BY counts DESC, month_id
"""

PAY_BY_PROVINCE_SQL = _WAREHOUSE + r"""
SELECT province, CAST(count(*) AS BIGINT) AS postings, avg(low) AS avg_low, avg(high) AS avg_high FROM (
    SELECT split_part(job_position, '/', 1) AS province,
           TRY_CAST(regexp_extract(salary, '^([0-9.]+)K-([0-9.]+)K/月$', 1) AS DOUBLE) AS low,
           TRY_CAST(regexp_extract(salary, '^([0-9.]+)K-([0-9.]+)K/月$', 2) AS DOUBLE) AS high
    FROM (SELECT DISTINCT * FROM np) WHERE salary <> '薪资面议'
) WHERE low IS NOT NULL AND high IS NOT NULL GROUP BY province
"""

COMPANY_BRANCH_PLACES_SQL = _WAREHOUSE + """
SELECT company_name, CAST(count(*) AS BIGINT) AS branches, list_sort(list(DISTINCT location)) AS places
FROM co GROUP BY company_name
"""

POSTINGS_BY_CHANNEL_MONTH_SQL = r"""
SELECT job_type AS channel,
       strftime(CASE WHEN regexp_full_match(job_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN TRY_STRPTIME(job_date, '%Y-%m-%d %H:%M:%S')
                     WHEN regexp_full_match(job_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN TRY_STRPTIME(job_date, '%Y-%m-%d') END, '%Y-%m') AS month,
       CAST(count(DISTINCT details_url) AS BIGINT) AS postings
FROM raw_postings GROUP BY 1, 2
"""

DUPLICATE_POSTINGS_SQL = """
SELECT details_url, crawled_at, new_job_name, copies FROM (
    SELECT *, CAST(count(*) OVER (PARTITION BY company_category, company_description, company_location, company_name,
        company_scale, company_tags, dead_line, details_url, job_academic, job_date, job_detail, job_good_list,
        job_graduates, job_money, job_position, job_time, job_type, job_week, new_job_name, profile_requirement,
        staff_amount, crawled_at) AS BIGINT) AS copies,
        row_number() OVER (PARTITION BY company_category, company_description, company_location, company_name,
        company_scale, company_tags, dead_line, details_url, job_academic, job_date, job_detail, job_good_list,
        job_graduates, job_money, job_position, job_time, job_type, job_week, new_job_name, profile_requirement,
        staff_amount, crawled_at) AS rn
    FROM raw_postings
) WHERE copies >= 2 AND rn = 1
"""

_POSTING_FIELDS = (
    "company_category company_description company_location company_name company_scale company_tags dead_line "
    "details_url job_academic job_date job_detail job_good_list job_graduates job_money job_position job_time "
    "job_type job_week new_job_name profile_requirement staff_amount"
).split()

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT) AS empties,
       CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values, CAST(max(length({c})) AS INTEGER) AS max_chars
FROM raw_postings"""
    for c in _POSTING_FIELDS
)

USER_SEARCH_PROFILE_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT keyword) AS BIGINT) AS keywords,
       CAST(COALESCE(sum(freq), 0) AS BIGINT) AS total_freq
FROM search_counts GROUP BY user_id
"""

KEYWORD_INDEX_SQL = """
SELECT keyword, rows, CAST(row_number() OVER (ORDER BY rows DESC, keyword) - 1 AS INTEGER) AS keyword_index
FROM (SELECT keyword, CAST(count(*) AS BIGINT) AS rows FROM search_counts WHERE keyword IS NOT NULL GROUP BY keyword)
"""

FAVORITE_KEYWORD_SQL = """
SELECT user_id, keyword, total FROM (
    SELECT user_id, keyword, total, row_number() OVER (PARTITION BY user_id ORDER BY total DESC, keyword) AS rn
    FROM (SELECT user_id, keyword, CAST(sum(freq) AS BIGINT) AS total FROM search_counts
          WHERE keyword IS NOT NULL AND freq IS NOT NULL GROUP BY user_id, keyword)
) WHERE rn = 1
"""

KEYWORD_JOB_SUPPLY_SQL = r"""
WITH k AS (
    SELECT lower(regexp_replace(keyword, '^\s+|\s+$', '', 'g')) AS keyword, user_id, freq FROM search_counts
),
d AS (
    SELECT keyword, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(COALESCE(sum(freq), 0) AS BIGINT) AS searches
    FROM k WHERE keyword IS NOT NULL AND keyword <> '' GROUP BY keyword
),
s AS (
    SELECT d.keyword, CAST(count(DISTINCT p.details_url) AS BIGINT) AS jobs
    FROM d JOIN raw_postings p ON strpos(lower(COALESCE(p.new_job_name, '')), d.keyword) > 0 GROUP BY d.keyword
)
SELECT d.keyword, d.users, d.searches, COALESCE(s.jobs, 0) AS jobs FROM d LEFT JOIN s ON d.keyword = s.keyword
"""

NEW_POSTINGS_PER_CRAWL_SQL = """
WITH p AS (SELECT DISTINCT CAST(crawled_at AS DATE) AS crawl_date, details_url FROM raw_postings),
f AS (SELECT details_url, min(crawl_date) AS first_date FROM p GROUP BY details_url)
SELECT p.crawl_date, CAST(count(*) AS BIGINT) AS postings,
       CAST(count(*) FILTER (WHERE p.crawl_date = f.first_date) AS BIGINT) AS new_postings
FROM p JOIN f ON p.details_url = f.details_url GROUP BY p.crawl_date
"""

LATEST_POSTINGS_SQL = _WAREHOUSE + """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY details_url ORDER BY crawled_at DESC, company_category DESC,
        company_description DESC, company_location DESC, company_name DESC, company_scale DESC, company_tags DESC,
        dead_line DESC, details_url DESC, job_academic DESC, job_date DESC, job_detail DESC, job_good_list DESC,
        job_graduates DESC, job_money DESC, job_position DESC, job_time DESC, job_type DESC, job_week DESC,
        new_job_name DESC, profile_requirement DESC, staff_amount DESC) AS rn
    FROM rp
) WHERE rn = 1
"""

LISTING_PAGE_TAGS_SQL = r"""
SELECT page_id, url,
       CASE WHEN regexp_extract(split_part_after, '^([a-z]+)', 1) <> '' THEN regexp_extract(split_part_after, '^([a-z]+)', 1) END AS channel,
       CASE WHEN regexp_extract(page_after, '^([0-9]+)', 1) <> '' THEN TRY_CAST(regexp_extract(page_after, '^([0-9]+)', 1) AS INTEGER) END AS page_no
FROM (SELECT page_id, url,
             CASE WHEN strpos(url, 'type=') > 0 THEN substr(url, strpos(url, 'type=') + 5) END AS split_part_after,
             CASE WHEN strpos(url, 'page=') > 0 THEN substr(url, strpos(url, 'page=') + 5) END AS page_after
      FROM job_pages)
"""

CRAWL_FETCH_REPORT_SQL = r"""
WITH t AS (
    SELECT p.url, p.status, p.html,
           CASE WHEN strpos(p.url, 'type=') > 0 AND regexp_matches(substr(p.url, strpos(p.url, 'type=') + 5), '^[a-z]')
                THEN 'listing' ELSE 'detail' END AS kind,
           f.n > 1 AS refetched
    FROM job_pages p JOIN (SELECT url, count(*) AS n FROM job_pages GROUP BY url) f ON p.url = f.url
)
SELECT kind, status, CAST(count(*) AS BIGINT) AS pages, CAST(count(DISTINCT url) AS BIGINT) AS urls,
       CAST(count(*) FILTER (WHERE html IS NULL) AS BIGINT) AS empty_html,
       CAST(count(DISTINCT url) FILTER (WHERE refetched) AS BIGINT) AS refetched_urls
FROM t GROUP BY kind, status
"""

SPLIT_PAY_HISTORY_SQL = r"""
SELECT job_type, job_name, year, salary, CASE WHEN year <= 2020 THEN 'known' ELSE 'forecast' END AS period
FROM (SELECT job_type, job_name,
             CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year, salary
      FROM pay_history) WHERE year IS NOT NULL
"""

PARSED_PAY_HISTORY_SQL = r"""
SELECT job_type, job_name, year, salary, low, high, (low + high) / 2 AS mid, (low + high) / 2 - low AS half_range
FROM (SELECT job_type, job_name,
             CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year, salary,
             CASE WHEN regexp_matches(salary, '([0-9]+)k-([0-9]+)k')
                  THEN TRY_CAST(regexp_extract(salary, '([0-9]+)k-([0-9]+)k', 1) AS DOUBLE) END AS low,
             CASE WHEN regexp_matches(salary, '([0-9]+)k-([0-9]+)k')
                  THEN TRY_CAST(regexp_extract(salary, '([0-9]+)k-([0-9]+)k', 2) AS DOUBLE) END AS high
      FROM pay_history)
"""

BRANCH_JOB_SHARE_SQL = _WAREHOUSE + """
SELECT company_name, location, branches, jobs, ((2000 * jobs + total) // (2 * total)) / 1000.0::DOUBLE AS share
FROM (SELECT company_name, location, count(*)::BIGINT AS branches, sum(n)::BIGINT AS jobs,
             (sum(sum(n)) OVER (PARTITION BY company_name))::BIGINT AS total
      FROM co JOIN (SELECT company_id, count(*) AS n FROM jb GROUP BY company_id) USING (company_id)
      GROUP BY company_name, location)
"""

REPOSTED_JOBS_SQL = _WAREHOUSE + """
SELECT jb.company_name, jb.job_name, jb.location, count(DISTINCT jb.origin_url)::BIGINT AS urls,
       list_sort(list_distinct(list(sa.salary))) AS bands
FROM jb JOIN sa ON sa.job_id = jb.job_id
GROUP BY jb.company_name, jb.job_name, jb.location, jb.job_desc HAVING count(DISTINCT jb.origin_url) > 1
"""

UNRESOLVED_PLACES_SQL = _WAREHOUSE + """
SELECT pn.place, pn.location,
       count(DISTINCT CASE WHEN part = 'company' THEN details_url END)::BIGINT AS company_postings,
       count(DISTINCT CASE WHEN part = 'job' THEN details_url END)::BIGINT AS job_postings
FROM pn JOIN (SELECT company_location AS place, details_url, 'company' AS part FROM rp
              UNION ALL SELECT job_position, details_url, 'job' FROM rp) AS used ON used.place = pn.place
WHERE (pn.location = '全国/全区' AND pn.place NOT IN ('', '全国'))
   OR (pn.location LIKE '%/全区' AND pn.location <> '全国/全区'
       AND pn.location NOT IN (SELECT parentname || '/全区' FROM city_list WHERE parentname IS NOT NULL))
GROUP BY pn.place, pn.location
"""

PAY_BAND_TREND_SQL = _WAREHOUSE + f"""
SELECT job_name, year, postings, mid, history_mid
FROM (SELECT job_name, year, count(*)::BIGINT AS postings,
             avg((split_part(salary, 'K-', 1)::DOUBLE + split_part(split_part(salary, 'K-', 2), 'K', 1)::DOUBLE) / 2) AS mid
      FROM (SELECT DISTINCT details_url, new_job_name AS job_name, year(posted)::INTEGER AS year, salary
            FROM (SELECT *, CASE WHEN regexp_full_match(job_date, '[0-9-]{{10}} [0-9:]{{8}}')
                                 THEN TRY_STRPTIME(job_date, '%Y-%m-%d %H:%M:%S')
                                 WHEN regexp_full_match(job_date, '[0-9-]{{10}}')
                                 THEN TRY_STRPTIME(job_date, '%Y-%m-%d') END AS posted FROM np)
            WHERE posted IS NOT NULL AND salary <> '薪资面议')
      GROUP BY job_name, year)
LEFT JOIN (SELECT job_name, year, avg(mid) AS history_mid
           FROM (SELECT * FROM ({PARSED_PAY_HISTORY_SQL})
                 UNION SELECT * FROM ({PARSED_PAY_HISTORY_SQL.replace("pay_history", "board_pay_history")}))
           WHERE mid IS NOT NULL GROUP BY job_name, year) USING (job_name, year)
"""
