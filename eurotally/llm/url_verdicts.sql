-- Each page's longest fitting rule, and whether its URL is, in some spelling, in the table of listed ones.
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')),
parts AS (
    SELECT row_number() OVER () AS n, page_id, is_page,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract(coalesce(url, ''), '://[^?#]*\??([^#]*)', 1) AS query
    FROM (SELECT page_id, url, true AS is_page FROM pages UNION ALL SELECT NULL, url, false FROM listed)),
canonical AS (
    SELECT *, struct_pack(
        site := regexp_replace(regexp_replace(host, '^(.*@)?(www\.)?', ''), '\.?(:(80|443)?)?$', ''),
        place := rtrim(regexp_replace(path, '/+', '/', 'g'), '/'),
        parameters := list_sort([one FOR one IN string_split(query, '&')
            IF one != '' AND NOT regexp_matches(one, '^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)')])) AS form
    FROM parts),
judged AS (
    SELECT page.page_id, page.host, page.path, rules.host || rules.path AS rule, rules.verdict,
           page.form.site != '' AND page.form IN (SELECT form FROM canonical WHERE NOT is_page) AS listed
    FROM canonical AS page
    LEFT JOIN rules ON (page.host = rules.host OR ends_with(page.host, '.' || rules.host))
                   AND starts_with(page.path, rules.path)
    WHERE is_page
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(rules.host || rules.path) DESC) = 1)
SELECT page_id, host, path, rule, coalesce(verdict, if(listed, 'block', 'allow')) AS verdict, listed FROM judged
