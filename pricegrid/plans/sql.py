"""DuckDB statements of what the exact jobs return, over the stored tables
registered as views under their own names. They restate each job's rule in
another engine's SQL, and the test suite compares the Spark jobs with them;
no job executes them."""

from __future__ import annotations

# One whitespace character as Python's str.isspace() sees it.
WS = r"[\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]"
TRIM_RE = rf"\A{WS}+|{WS}+\z"
PCT_RE = rf"([0-9]+(?:[.,][0-9]+)?){WS}*%"


def _trim(x: str) -> str:
    return f"regexp_replace(coalesce({x}, ''), '{TRIM_RE}', '', 'g')"


def _money(x: str) -> str:
    return f"coalesce(try_cast(nullif(regexp_replace(split_part(coalesce({x}, ''), 'đ', 1), '[^0-9]', '', 'g'), '') AS BIGINT), 0)"


# Every derived field of a distinct landed card, layer by layer.
CARD_FIELDS_CTE = rf"""
c0 AS (SELECT DISTINCT ON (card_id) * FROM cards),
c1 AS (
  SELECT c0.*, lower(coalesce(c0.name, '')) AS t, r.source_label, r.code_prefix,
         coalesce(r.derives_discount, false) AS derives, coalesce(r.imputes_unit, false) AS imputes,
         coalesce(r.has_unit_label, false) AS has_label, r.note_rule, r.origin_url, r.source_id IS NOT NULL AS known
  FROM c0 LEFT JOIN retailers r ON c0.source_id = r.source_id),
c2 AS (
  SELECT *,
    trim(regexp_replace(strip_accents(t), '[^a-z0-9]+', ' ', 'g')) AS normalized_name,
    regexp_extract(t, '([0-9]+){WS}*ml', 1) AS ml,
    regexp_extract(t, '([0-9]+){WS}*cl', 1) AS cl,
    regexp_extract(t, '([0-9]+){WS}*(?:lon|chai)', 1) AS pk1,
    regexp_extract(t, '(?:thùng|lốc|hop|hộp){WS}*([0-9]+)', 1) AS pk2,
    regexp_extract(regexp_replace(t, '[0-9]+{WS}*(?:ml|cl)', '', 'g'), '([0-9]+)', 1) AS pk3,
    coalesce((SELECT b.brand FROM brand_rules b
              WHERE CASE WHEN b.match = 'prefix' THEN starts_with(t, b.pattern) ELSE contains(t, b.pattern) END
              ORDER BY b.priority LIMIT 1), '') AS brand,
    (SELECT b.priority FROM brand_rules b
              WHERE CASE WHEN b.match = 'prefix' THEN starts_with(t, b.pattern) ELSE contains(t, b.pattern) END
              ORDER BY b.priority LIMIT 1) AS rule_priority,
    {_money('price_text')} AS sale_amount,
    {_money('list_price_text')} AS list_amount,
    {_trim('unit_text')} AS label0,
    {_trim('note_text')} AS n,
    list_extract(regexp_extract_all(array_to_string(coalesce(promo_parts, []::VARCHAR[]), ' '), '{PCT_RE}', 1), -1) AS pct_raw
  FROM c1),
c3 AS (
  SELECT *,
    CASE WHEN ml <> '' THEN ml || 'ml' WHEN cl <> '' THEN cl || 'cl' ELSE '' END AS capacity,
    CASE WHEN pk1 <> '' THEN pk1 WHEN pk2 <> '' THEN pk2 ELSE pk3 END AS raw_packing,
    CASE WHEN list_amount > 0 THEN list_amount ELSE sale_amount END AS price,
    sale_amount AS price_after_promotion,
    CASE WHEN position(':' IN label0) > 0 THEN {_trim("substr(label0, position(':' IN label0) + 1)")} ELSE label0 END AS label,
    replace(pct_raw, ',', '.') AS pct_num
  FROM c2),
c4 AS (
  SELECT *,
    CASE WHEN raw_packing IN ('1', '4', '6', '12', '20', '24') THEN raw_packing ELSE '1' END AS packing,
    CASE WHEN has_label AND label <> '' THEN label WHEN contains(t, 'thùng') THEN 'Thùng'
         WHEN contains(t, 'lon') THEN 'Lon' WHEN contains(t, 'chai') THEN 'Chai' ELSE '' END AS unit0,
    CASE WHEN note_rule = 'keep' THEN n
         WHEN note_rule = 'drop_sku' THEN CASE WHEN regexp_matches(n, '\A[A-Za-z0-9]+\z') THEN '' ELSE n END
         ELSE '' END AS note,
    coalesce(
      CASE WHEN ltrim(regexp_extract(pct_num, '^([0-9]+)', 1), '0') = '' THEN '0'
           ELSE ltrim(regexp_extract(pct_num, '^([0-9]+)', 1), '0') END
      || CASE WHEN rtrim(regexp_extract(pct_num, '\.([0-9]+)$', 1), '0') <> ''
              THEN '.' || rtrim(regexp_extract(pct_num, '\.([0-9]+)$', 1), '0') ELSE '' END
      || '%', '') AS advertised
  FROM c3),
c5 AS (
  SELECT *,
    CASE WHEN imputes AND unit0 = '' AND price > 0 AND price < 40000 THEN 'Lon' ELSE unit0 END AS unit,
    CASE WHEN advertised <> '' THEN advertised
         WHEN derives AND price > price_after_promotion AND price_after_promotion > 0
         THEN regexp_replace(regexp_replace(printf('%.2f', (price - price_after_promotion)::DOUBLE * 100.0::DOUBLE / price::DOUBLE), '0+$', ''), '\.$', '') || '%'
         ELSE '' END AS promotion,
    upper(concat_ws('_', nullif(replace({_trim('brand')}, ' ', ''), ''), nullif({_trim('capacity')}, ''), nullif({_trim('packing')}, ''))) AS product_key
  FROM c4),
cards_x AS (SELECT *, concat_ws('_', code_prefix, product_key, substr(sha1(normalized_name), 1, 8)) AS code FROM c5)
"""


def _card_query(select: str, where: str = "") -> str:
    return f"WITH {CARD_FIELDS_CTE} SELECT {select} FROM cards_x {where}"


ORACLE_SQL: dict[str, str] = {
    "normalize_titles": _card_query("card_id, normalized_name"),
    "extract_capacities": _card_query("card_id, capacity"),
    "extract_pack_sizes": _card_query("card_id, raw_packing"),
    "restrict_pack_sizes": _card_query("card_id, raw_packing, packing"),
    "infer_units": _card_query("card_id, unit0 AS unit"),
    "impute_units": _card_query("card_id, unit"),
    "tag_brands": _card_query("card_id, brand"),
    "select_notes": _card_query("card_id, note"),
    "parse_prices": _card_query("card_id, sale_amount, list_amount"),
    "reconcile_prices": _card_query("card_id, price, price_after_promotion"),
    "extract_promotions": _card_query("card_id, advertised AS promotion"),
    "derive_discounts": _card_query("card_id, promotion"),
    "assign_product_keys": _card_query("card_id, product_key"),
    "assign_listing_codes": _card_query("card_id, code", "WHERE known"),
    "cross_retailer_price_compare": """
        SELECT product_key, crawl_date, count(DISTINCT source) AS retailers, count(*) AS listings,
               min(price_after_promotion) AS min_price, max(price_after_promotion) AS max_price
        FROM catalog WHERE price_after_promotion > 0 GROUP BY product_key, crawl_date""",
    "cheapest_retailer_per_product": """
        WITH s AS (SELECT product_key, crawl_date, source, min(price_after_promotion) AS p
                   FROM catalog WHERE price_after_promotion > 0 GROUP BY ALL),
        m AS (SELECT product_key, crawl_date, min(p) AS min_price FROM s GROUP BY ALL)
        SELECT m.product_key, m.crawl_date, m.min_price,
               list_sort(list(s.source) FILTER (WHERE s.p = m.min_price)) AS cheapest_sources,
               min(s.p) FILTER (WHERE s.p > m.min_price) AS runner_up_price
        FROM m JOIN s ON s.product_key = m.product_key AND s.crawl_date = m.crawl_date
        GROUP BY m.product_key, m.crawl_date, m.min_price""",
    "price_spread_by_product": """
        WITH s AS (SELECT product_key, source, min(price_after_promotion) AS p
                   FROM catalog WHERE price_after_promotion > 0 GROUP BY ALL)
        SELECT product_key, count(*) AS retailers, min(p) AS min_price, max(p) AS max_price,
               max(p)::DOUBLE / min(p)::DOUBLE AS spread_ratio
        FROM s GROUP BY product_key HAVING count(*) >= 2""",
    "unit_price_per_litre": rf"""
        WITH r AS (
          SELECT *, lower({_trim('capacity')}) AS cap FROM catalog WHERE price_after_promotion > 0),
        v AS (
          SELECT *, regexp_extract(cap, '^([0-9]+)', 1)::DOUBLE * CASE WHEN suffix(cap, 'cl') THEN 10.0 ELSE 1.0 END AS ml,
                 packing::DOUBLE AS pack
          FROM r WHERE regexp_matches(cap, '^[0-9]+(ml|cl)$') AND regexp_matches(coalesce(packing, ''), '^[0-9]+$'))
        SELECT source, product_key, crawl_date,
               min(price_after_promotion::DOUBLE / (ml * pack / 1000.0)) AS min_price_per_litre, count(*) AS listings
        FROM v WHERE pack > 0 GROUP BY ALL""",
    "top_cheapest_per_brand": rf"""
        WITH b AS (SELECT brand, source, code, min(price_after_promotion) AS min_price FROM catalog
                   WHERE price_after_promotion > 0 AND {_trim('brand')} <> '' GROUP BY ALL),
        r AS (SELECT *, row_number() OVER (PARTITION BY brand ORDER BY min_price, source, code)::INTEGER AS rank FROM b)
        SELECT brand, rank, source, code, min_price FROM r WHERE rank <= 5""",
    "brand_share_by_retailer": """
        WITH c AS (SELECT source, coalesce(brand, '') AS brand, count(*) AS listings FROM catalog GROUP BY ALL)
        SELECT *, listings::DOUBLE / sum(listings) OVER (PARTITION BY source) AS share FROM c""",
    "promotion_depth_by_brand": rf"""
        WITH d AS (SELECT coalesce(brand, '') AS brand,
                          CASE WHEN regexp_matches({_trim('promotion')}, '^[0-9]+(\.[0-9]+)?%$')
                               THEN rtrim({_trim('promotion')}, '%')::DOUBLE END AS depth FROM catalog)
        SELECT brand, count(*) AS listings, count(depth) AS promoted, avg(depth) AS avg_depth, max(depth) AS max_depth
        FROM d GROUP BY brand""",
    "promotion_rate_by_retailer": rf"""
        SELECT source, crawl_date, count(*) AS listings, count(*) FILTER (WHERE {_trim('promotion')} <> '') AS promoted,
               (count(*) FILTER (WHERE {_trim('promotion')} <> ''))::DOUBLE / count(*)::DOUBLE AS rate
        FROM catalog GROUP BY ALL""",
    "top_discounts_per_day": """
        WITH d AS (SELECT crawl_date, source, code,
                          max((price - price_after_promotion)::DOUBLE * 100.0::DOUBLE / price::DOUBLE) AS discount
                   FROM catalog WHERE price > price_after_promotion AND price_after_promotion > 0 GROUP BY ALL),
        r AS (SELECT *, row_number() OVER (PARTITION BY crawl_date ORDER BY discount DESC, source, code)::INTEGER AS rank FROM d)
        SELECT crawl_date, rank, source, code, discount FROM r WHERE rank <= 10""",
    "catalog_rollup": """
        SELECT (CASE grouping(source, brand) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END)::INTEGER AS level,
               source, brand, count(*) AS listings, avg(price_after_promotion) FILTER (WHERE price_after_promotion > 0) AS avg_price
        FROM (SELECT source, coalesce(brand, '') AS brand, price_after_promotion FROM catalog)
        GROUP BY ROLLUP (source, brand)""",
    "price_outliers_by_product": """
        WITH o AS (SELECT * FROM catalog WHERE price_after_promotion > 0),
        m AS (SELECT product_key, median(price_after_promotion::DOUBLE) AS median FROM o GROUP BY product_key HAVING count(*) >= 5),
        d AS (SELECT DISTINCT source, code, crawl_date, price_after_promotion, product_key FROM o)
        SELECT d.*, m.median, d.price_after_promotion::DOUBLE / m.median AS ratio
        FROM d JOIN m USING (product_key)
        WHERE d.price_after_promotion::DOUBLE / m.median < 0.5 OR d.price_after_promotion::DOUBLE / m.median > 2.0""",
    "daily_price_changes": """
        WITH d AS (SELECT source, code, crawl_date, min(price_after_promotion) AS price FROM catalog
                   WHERE price_after_promotion > 0 GROUP BY ALL),
        l AS (SELECT *, lag(crawl_date) OVER w AS prev_date, lag(price) OVER w AS prev_price FROM d
              WINDOW w AS (PARTITION BY source, code ORDER BY crawl_date))
        SELECT source, code, crawl_date, prev_date, prev_price, price, price - prev_price AS change
        FROM l WHERE prev_date IS NOT NULL AND price <> prev_price""",
    "product_price_trend": """
        WITH w AS (SELECT product_key, source, date_trunc('week', crawl_date)::DATE AS week_start, min(price_after_promotion) AS min_price
                   FROM catalog WHERE price_after_promotion > 0 GROUP BY ALL),
        l AS (SELECT *, lag(min_price) OVER (PARTITION BY product_key, source ORDER BY week_start) AS previous_price FROM w)
        SELECT *, min_price - previous_price AS change FROM l""",
    "price_drop_alerts": """
        WITH d AS (SELECT source, code, crawl_date, min(price_after_promotion) AS price FROM catalog
                   WHERE price_after_promotion > 0 GROUP BY ALL),
        l AS (SELECT *, lag(price) OVER (PARTITION BY source, code ORDER BY crawl_date) AS prev_price FROM d)
        SELECT source, code, crawl_date, prev_price, price, (prev_price - price)::DOUBLE * 100.0::DOUBLE / prev_price::DOUBLE AS drop_pct
        FROM l WHERE prev_price IS NOT NULL AND (prev_price - price)::DOUBLE * 100.0::DOUBLE / prev_price::DOUBLE >= 10""",
    "listing_price_history": """
        WITH d AS (SELECT source, code, crawl_date, min(price_after_promotion) AS price FROM catalog
                   WHERE price_after_promotion > 0 GROUP BY ALL),
        f AS (SELECT *, CASE WHEN lag(price) OVER w = price THEN 0 ELSE 1 END AS new_run FROM d
              WINDOW w AS (PARTITION BY source, code ORDER BY crawl_date)),
        r AS (SELECT *, sum(new_run) OVER (PARTITION BY source, code ORDER BY crawl_date) AS run FROM f),
        g AS (SELECT source, code, run, min(crawl_date) AS valid_from, max(crawl_date) AS valid_to, min(price) AS price,
                     count(*) AS observations FROM r GROUP BY ALL)
        SELECT source, code, valid_from, valid_to, price, observations,
               run = max(run) OVER (PARTITION BY source, code) AS is_current FROM g""",
    "latest_price_per_listing": """
        WITH d AS (SELECT source, code, crawl_date, min(price_after_promotion) AS price FROM catalog
                   WHERE price_after_promotion > 0 GROUP BY ALL),
        l AS (SELECT *, lag(price) OVER (PARTITION BY source, code ORDER BY crawl_date) AS previous_price,
                     row_number() OVER (PARTITION BY source, code ORDER BY crawl_date DESC) AS rn FROM d)
        SELECT source, code, crawl_date AS last_date, price, previous_price FROM l WHERE rn = 1""",
    "first_seen_listings": """
        WITH f AS (SELECT source, code, min(crawl_date) AS first_seen FROM catalog GROUP BY ALL)
        SELECT f.source, f.code, f.first_seen, min(c.name) AS name
        FROM f JOIN catalog c ON c.source = f.source AND c.code = f.code AND c.crawl_date = f.first_seen
        GROUP BY ALL""",
    "delisted_listings": """
        WITH l AS (SELECT source, code, max(crawl_date) AS last_seen FROM catalog GROUP BY ALL),
        r AS (SELECT source, max(crawl_date) AS retailer_last FROM catalog GROUP BY ALL)
        SELECT l.source, l.code, l.last_seen, r.retailer_last, (r.retailer_last - l.last_seen)::INTEGER AS gap_days
        FROM l JOIN r USING (source) WHERE l.last_seen < r.retailer_last""",
    "retailer_price_index": """
        WITH d AS (SELECT source, code, crawl_date, min(price_after_promotion) AS price FROM catalog
                   WHERE price_after_promotion > 0 GROUP BY ALL),
        dates AS (SELECT source, crawl_date, lag(crawl_date) OVER (PARTITION BY source ORDER BY crawl_date) AS prev_date
                  FROM (SELECT DISTINCT source, crawl_date FROM d)),
        m AS (SELECT dt.source, dt.crawl_date, count(*) AS matched, avg(ln(cur.price::DOUBLE / prv.price::DOUBLE)) AS step
              FROM dates dt JOIN d cur ON cur.source = dt.source AND cur.crawl_date = dt.crawl_date
                            JOIN d prv ON prv.source = dt.source AND prv.code = cur.code AND prv.crawl_date = dt.prev_date
              GROUP BY ALL)
        SELECT dt.source, dt.crawl_date,
               100.0 * exp(sum(coalesce(m.step, 0.0)) OVER (PARTITION BY dt.source ORDER BY dt.crawl_date)) AS index,
               coalesce(m.matched, 0) AS matched
        FROM dates dt LEFT JOIN m USING (source, crawl_date)""",
    "product_key_collisions": """
        SELECT product_key, count(DISTINCT coalesce(normalized_name, '')) AS names, count(DISTINCT source) AS retailers,
               count(*) AS rows
        FROM catalog GROUP BY product_key HAVING count(DISTINCT coalesce(normalized_name, '')) >= 2""",
    "listing_code_collisions": """
        SELECT code, count(DISTINCT coalesce(name, '')) AS names, count(*) AS rows
        FROM catalog GROUP BY code HAVING count(DISTINCT coalesce(name, '')) >= 2""",
    "inverted_price_listings": """
        SELECT source, code, crawl_date, price, price_after_promotion, count(*) AS rows
        FROM catalog WHERE price_after_promotion > price AND price > 0 GROUP BY ALL""",
    "count_by_source": "SELECT source, count(*) AS listings FROM catalog GROUP BY ROLLUP (source)",
    "dedupe_listings": """
        SELECT source, code, name, brand, normalized_name, unit, packing, size, capacity, price, price_after_promotion,
               promotion, url, note, crawl_date, product_key, count(*) AS copies
        FROM catalog GROUP BY ALL""",
}

ORACLE_SQL.update(
    {
        "dedupe_cards": """
            SELECT card_id, source_id, captured_at, ingested_at, page_no, page_url, card_pos, name, href, price_text,
                   list_price_text, promo_parts, note_text, unit_text, error, count(*) AS copies
            FROM cards GROUP BY ALL""",
        "split_rejects": rf"""
            SELECT DISTINCT card_id, error IS NULL AS kept, source_id, page_no, card_pos,
                   CASE WHEN error IS NOT NULL THEN {_trim('error')} END AS reason FROM cards""",
        "brand_rule_hits": _card_query(
            "b.priority, b.pattern, b.brand, count(x.card_id) AS hits",
            "x RIGHT JOIN brand_rules b ON x.rule_priority = b.priority GROUP BY b.priority, b.pattern, b.brand",
        ),
        "unbranded_titles": _card_query(
            "normalized_name, count(*) AS cards, count(DISTINCT source_id) AS retailers",
            "WHERE brand = '' AND normalized_name <> '' GROUP BY normalized_name",
        ),
        "advertised_vs_derived_discount_check": f"""
            WITH {CARD_FIELDS_CTE},
            d AS (SELECT card_id, source_id, rtrim(advertised, '%')::DOUBLE AS advertised,
                         (price - price_after_promotion)::DOUBLE * 100.0::DOUBLE / price::DOUBLE AS derived
                  FROM cards_x WHERE advertised <> '' AND price > price_after_promotion AND price_after_promotion > 0)
            SELECT card_id, source_id, advertised, derived, abs(advertised - derived) AS gap FROM d WHERE abs(advertised - derived) > 1""",
        "card_quality_report": _card_query(
            f"""source_id, count(*) AS cards, count(*) FILTER (WHERE {_trim('name')} = '') AS no_title,
                count(*) FILTER (WHERE sale_amount = 0) AS no_price, count(*) FILTER (WHERE {_trim('href')} = '') AS no_link,
                count(*) FILTER (WHERE error IS NOT NULL) AS unreadable""",
            "GROUP BY source_id",
        ),
        "title_token_frequencies": f"""
            WITH {CARD_FIELDS_CTE},
            t AS (SELECT card_id, unnest(string_split(normalized_name, ' ')) AS token FROM cards_x WHERE normalized_name <> '')
            SELECT token, count(DISTINCT card_id) AS cards, count(*) AS occurrences FROM t GROUP BY token""",
        "pack_size_distribution": _card_query(
            "source_id, raw_packing, packing, count(*) AS cards", "GROUP BY source_id, raw_packing, packing"
        ),
        "late_card_report": """
            SELECT source_id, captured_at::DATE AS capture_date, count(*) AS cards,
                   count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(captured_at) > 86400000000::BIGINT) AS late,
                   max((epoch_us(ingested_at) - epoch_us(captured_at))::DOUBLE / 3.6e9) AS max_late_hours
            FROM (SELECT DISTINCT ON (card_id) * FROM cards) GROUP BY ALL""",
        "validate_cards": f"""
            WITH f AS (
              SELECT count(*) FILTER (WHERE r.source_id IS NULL) AS unknown_source,
                     count(*) FILTER (WHERE c.error IS NOT NULL) AS unreadable,
                     count(*) - count(DISTINCT c.card_id) AS repeated,
                     count(*) FILTER (WHERE {_trim('c.name')} = '') AS no_title,
                     count(*) FILTER (WHERE {_money('c.price_text')} = 0 AND {_money('c.list_price_text')} = 0) AS no_price
              FROM cards c LEFT JOIN retailers r ON c.source_id = r.source_id)
            SELECT 'unknown_source' AS "check", unknown_source AS failed FROM f
            UNION ALL SELECT 'unreadable', unreadable FROM f
            UNION ALL SELECT 'repeated', repeated FROM f
            UNION ALL SELECT 'no_title', no_title FROM f
            UNION ALL SELECT 'no_price', no_price FROM f""",
    }
)

# The five retailer labels of the stored retailer profiles, in run order.
RETAILER_LABELS = ("bachhoaxanh", "megamarket", "lottemart", "kingfoodmart", "cooponline")

ORACLE_SQL.update(
    {
        "conform_listings": """
            SELECT coalesce(source, '') AS source, coalesce(code, '') AS code, coalesce(name, '') AS name,
                   coalesce(brand, '') AS brand, coalesce(normalized_name, '') AS normalized_name, coalesce(unit, '') AS unit,
                   CASE WHEN coalesce(packing, '') = '' THEN '1' ELSE packing END AS packing, '' AS size,
                   coalesce(capacity, '') AS capacity, coalesce(price, 0) AS price,
                   coalesce(price_after_promotion, 0) AS price_after_promotion, coalesce(promotion, '') AS promotion,
                   coalesce(url, '') AS url, coalesce(note, '') AS note, crawl_date,
                   CASE WHEN coalesce(product_key, '') = '' THEN '1' ELSE product_key END AS product_key
            FROM catalog""",
        "retailer_price_matrix": "SELECT product_key, crawl_date, "
        + ", ".join(f"min(price_after_promotion) FILTER (WHERE source = '{lab}') AS {lab}" for lab in RETAILER_LABELS)
        + " FROM catalog WHERE price_after_promotion > 0 AND source IN ("
        + ", ".join(f"'{lab}'" for lab in RETAILER_LABELS)
        + ") GROUP BY ALL",
        "retailer_coverage_matrix": "SELECT product_key, "
        + ", ".join(f"count(*) FILTER (WHERE source = '{lab}') AS {lab}" for lab in RETAILER_LABELS)
        + ", count(*) AS total FROM catalog GROUP BY product_key",
    }
)

ORACLE_SQL.update(
    {
        "match_label_consensus": """
            WITH r AS (SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY labeled_at DESC, label_id DESC) AS rn,
                              count(*) OVER (PARTITION BY pair_id) AS judgements,
                              count(DISTINCT same_product) OVER (PARTITION BY pair_id) > 1 AS disputed
                       FROM match_labels)
            SELECT pair_id, left_source, left_name, right_source, right_name, same_product, judgements, disputed
            FROM r WHERE rn = 1""",
        "write_catalog_csv": """
            SELECT coalesce(source, '') AS source, coalesce(code, '') AS code, coalesce(name, '') AS name,
                   coalesce(brand, '') AS brand, coalesce(normalized_name, '') AS normalized_name, coalesce(unit, '') AS unit,
                   coalesce(packing, '') AS packing, coalesce(size, '') AS size, coalesce(capacity, '') AS capacity,
                   coalesce(price::VARCHAR, '') AS price, coalesce(price_after_promotion::VARCHAR, '') AS price_after_promotion,
                   coalesce(promotion, '') AS promotion, coalesce(url, '') AS url, coalesce(note, '') AS note,
                   coalesce(strftime(crawl_date, '%Y-%m-%d'), '') AS crawl_date, coalesce(product_key, '') AS product_key
            FROM catalog""",
        "export_source_csvs": """
            SELECT r.source_id, c.crawl_date, r.source_id || '_beer_prices_' || strftime(c.crawl_date, '%Y%m%d') || '.csv' AS file_name,
                   count(*) AS rows
            FROM catalog c JOIN retailers r ON c.source = r.source_label GROUP BY ALL""",
        "stream_counts_by_source": """
            SELECT source_id, captured_at::DATE AS capture_date, count(DISTINCT card_id) AS listings
            FROM cards WHERE error IS NULL AND source_id IN (SELECT source_id FROM retailers) GROUP BY ALL""",
        "stream_daily_min_price": _card_query(
            """product_key, captured_at::DATE AS crawl_date, min(price_after_promotion) AS min_price,
               count(DISTINCT source_label) AS retailers, count(*) AS listings""",
            """WHERE known AND error IS NULL AND price_after_promotion > 0
                 AND epoch_us(ingested_at) - epoch_us(captured_at) <= 172800000000::BIGINT
               GROUP BY product_key, captured_at::DATE""",
        ),
        "stream_price_drop_alerts": f"""
            WITH {CARD_FIELDS_CTE},
            d AS (SELECT source_label AS source, code, captured_at::DATE AS crawl_date, min(price_after_promotion) AS price
                  FROM cards_x WHERE known AND error IS NULL AND price_after_promotion > 0 GROUP BY ALL),
            l AS (SELECT *, lag(price) OVER (PARTITION BY source, code ORDER BY crawl_date) AS prev_price FROM d)
            SELECT source, code, crawl_date, prev_price, price,
                   (prev_price - price)::DOUBLE * 100.0::DOUBLE / prev_price::DOUBLE AS drop_pct
            FROM l WHERE prev_price IS NOT NULL AND (prev_price - price)::DOUBLE * 100.0::DOUBLE / prev_price::DOUBLE >= 10""",
        "similar_title_pairs": f"""
            WITH {CARD_FIELDS_CTE},
            items AS (SELECT DISTINCT source_id, normalized_name, list_distinct(string_split(normalized_name, ' ')) AS toks
                      FROM cards_x WHERE known AND normalized_name <> ''),
            p AS (SELECT a.source_id AS left_source, a.normalized_name AS left_name, b.source_id AS right_source,
                         b.normalized_name AS right_name,
                         len(list_intersect(a.toks, b.toks))::DOUBLE
                           / (len(a.toks) + len(b.toks) - len(list_intersect(a.toks, b.toks)))::DOUBLE AS jaccard
                  FROM items a JOIN items b ON a.source_id <> b.source_id
                   AND (a.source_id < b.source_id OR (a.source_id = b.source_id AND a.normalized_name < b.normalized_name)))
            SELECT * FROM p WHERE jaccard >= 0.8""",
    }
)


def _title_identity_cte(rows_sql: str) -> str:
    """Brand, volume, pack size, key and matching title of every ``name`` of ``rows_sql``
    (which also yields ``code_prefix``), as ``titled``."""
    return rf"""
t1 AS (SELECT *, lower(name) AS t FROM ({rows_sql})),
t2 AS (
  SELECT *,
    trim(regexp_replace(strip_accents(t), '[^a-z0-9]+', ' ', 'g')) AS normalized_name,
    regexp_extract(t, '([0-9]+){WS}*ml', 1) AS ml,
    regexp_extract(t, '([0-9]+){WS}*cl', 1) AS cl,
    regexp_extract(t, '([0-9]+){WS}*(?:lon|chai)', 1) AS pk1,
    regexp_extract(t, '(?:thùng|lốc|hop|hộp){WS}*([0-9]+)', 1) AS pk2,
    regexp_extract(regexp_replace(t, '[0-9]+{WS}*(?:ml|cl)', '', 'g'), '([0-9]+)', 1) AS pk3,
    coalesce((SELECT b.brand FROM brand_rules b
              WHERE CASE WHEN b.match = 'prefix' THEN starts_with(t, b.pattern) ELSE contains(t, b.pattern) END
              ORDER BY b.priority LIMIT 1), '') AS new_brand
  FROM t1),
t3 AS (
  SELECT *,
    CASE WHEN ml <> '' THEN ml || 'ml' WHEN cl <> '' THEN cl || 'cl' ELSE '' END AS capacity,
    CASE WHEN (CASE WHEN pk1 <> '' THEN pk1 WHEN pk2 <> '' THEN pk2 ELSE pk3 END) IN ('1', '4', '6', '12', '20', '24')
         THEN (CASE WHEN pk1 <> '' THEN pk1 WHEN pk2 <> '' THEN pk2 ELSE pk3 END) ELSE '1' END AS packing
  FROM t2),
titled AS (
  SELECT *, upper(concat_ws('_', nullif(replace({_trim('new_brand')}, ' ', ''), ''), nullif(capacity, ''), nullif(packing, ''))) AS new_product_key
  FROM t3)
"""


ORACLE_SQL["rederive_catalog_identity"] = f"""
    WITH {_title_identity_cte('''
        SELECT c.source, c.code, coalesce(c.name, '') AS name, r.code_prefix, count(*) AS rows
        FROM catalog c JOIN retailers r ON c.source = r.source_label GROUP BY ALL''')}
    SELECT source, code, name, new_brand, new_product_key,
           concat_ws('_', code_prefix, new_product_key, substr(sha1(normalized_name), 1, 8)) AS new_code,
           concat_ws('_', code_prefix, new_product_key, substr(sha1(normalized_name), 1, 8)) <> code AS changed, rows
    FROM titled"""

ORACLE_SQL["retailer_daily_coverage"] = """
    WITH d AS (SELECT source, crawl_date, count(*) AS listings FROM catalog GROUP BY ALL),
    m AS (SELECT source, median(listings::DOUBLE) AS median_listings FROM d GROUP BY source)
    SELECT d.source, d.crawl_date, d.listings, m.median_listings, d.listings::DOUBLE / m.median_listings AS coverage,
           d.listings::DOUBLE / m.median_listings < 0.5 AS partial
    FROM d JOIN m USING (source)"""

# Card links resolved against their page (RFC 3986), after the card fields.
CARD_URLS_CTE = rf"""
u1 AS (SELECT *, {_trim('href')} AS ref,
              regexp_extract(coalesce(page_url, ''), '^([^:/?#]+:(?://[^/?#]*)?)', 1) AS borigin FROM cards_x),
u2 AS (SELECT *, regexp_extract(ref, '^([^?#]*)', 1) AS rpath, substr(coalesce(page_url, ''), length(borigin) + 1) AS btail FROM u1),
u3 AS (SELECT *, substr(ref, length(rpath) + 1) AS rrest, regexp_extract(btail, '^([^?#]*)', 1) AS bpath,
              regexp_extract(btail, '^[^?#]*(\?[^#]*)', 1) AS bquery FROM u2),
u4 AS (SELECT *, CASE WHEN starts_with(rpath, '/') THEN rpath
                      WHEN contains(borigin, '//') AND bpath = '' THEN '/' || rpath
                      ELSE '/' || regexp_replace(regexp_extract(bpath, '^(.*/)', 1), '^/', '') || rpath END AS apath FROM u3),
u5 AS (SELECT *, string_split(substr(apath, 2), '/') AS asegs FROM u4),
u6 AS (SELECT *, list_reduce(asegs, lambda acc, x: CASE WHEN x = '..' THEN acc[:greatest(len(acc) - 1, 0)]
                                                         WHEN x = '.' THEN acc ELSE list_append(acc, x) END, []::VARCHAR[]) AS kept FROM u5),
u7 AS (SELECT *, CASE WHEN rpath = '' THEN bpath
                      WHEN regexp_matches(apath, '(^|/)\.\.?(/|$)')
                      THEN '/' || array_to_string(CASE WHEN list_extract(asegs, -1) IN ('.', '..') THEN list_append(kept, '') ELSE kept END, '/')
                      ELSE apath END AS path FROM u6),
cards_u AS (
  SELECT *, CASE WHEN ref = '' THEN CASE WHEN source_id = 'coop' THEN coalesce(origin_url, '') ELSE '' END
                 WHEN regexp_matches(ref, '^[A-Za-z][A-Za-z0-9+.\-]*:') THEN ref
                 WHEN starts_with(ref, '//') THEN split_part(borigin, ':', 1) || ':' || ref
                 ELSE borigin || path || CASE WHEN rpath = '' AND NOT starts_with(rrest, '?') THEN bquery || rrest ELSE rrest END
            END AS url
  FROM u7)
"""

_LISTING_SELECT = """source_label AS source, code, coalesce(name, '') AS name, brand, normalized_name, unit, packing, '' AS size,
       capacity, price, price_after_promotion, promotion, url, note, captured_at::DATE AS crawl_date, product_key"""
_NEW_LISTINGS = f"WITH {CARD_FIELDS_CTE}, {CARD_URLS_CTE}"

ORACLE_SQL.update(
    {
        "resolve_urls": f"{_NEW_LISTINGS} SELECT card_id, url FROM cards_u",
        "stream_cards_to_listings": f"{_NEW_LISTINGS} SELECT card_id, {_LISTING_SELECT} FROM cards_u WHERE known AND error IS NULL",
        "append_daily_catalog": f"""{_NEW_LISTINGS},
            fresh AS (SELECT {_LISTING_SELECT} FROM cards_u WHERE known AND error IS NULL)
            SELECT source, code, name, brand, normalized_name, unit, packing, size, capacity, price, price_after_promotion,
                   promotion, url, note, crawl_date, product_key FROM catalog
            WHERE crawl_date NOT IN (SELECT crawl_date FROM fresh)
            UNION ALL SELECT * FROM fresh""",
    }
)

# Same-day rows of a listing are settled by greatest (name, price, displayed price), NULL lowest.
ORACLE_SQL["upsert_latest_listings"] = """
    WITH g AS (SELECT source, code, min(crawl_date) AS first_seen, max(crawl_date) AS last_seen,
                      count(DISTINCT crawl_date) AS days_seen FROM catalog GROUP BY ALL),
    r AS (SELECT source, code, name, price, price_after_promotion,
                 row_number() OVER (PARTITION BY source, code
                                    ORDER BY crawl_date DESC, name DESC NULLS LAST, price DESC NULLS LAST,
                                             price_after_promotion DESC NULLS LAST) AS rn
          FROM catalog)
    SELECT g.source, g.code, g.first_seen, g.last_seen, g.days_seen, r.name, r.price, r.price_after_promotion
    FROM g JOIN r ON g.source = r.source AND g.code = r.code AND r.rn = 1"""

# With no dates given, the latest crawl date is compared with the one before it.
ORACLE_SQL["catalog_diff_between_dates"] = """
    WITH d AS (SELECT DISTINCT crawl_date FROM catalog ORDER BY crawl_date DESC LIMIT 2),
    dates AS (SELECT max(crawl_date) AS new_date, min(crawl_date) AS old_date FROM d),
    o AS (SELECT source, code, min(price_after_promotion) AS old_price FROM catalog
          WHERE crawl_date = (SELECT old_date FROM dates) GROUP BY ALL),
    n AS (SELECT source, code, min(price_after_promotion) AS new_price FROM catalog
          WHERE crawl_date = (SELECT new_date FROM dates) GROUP BY ALL),
    j AS (SELECT coalesce(o.source, n.source) AS source, coalesce(o.code, n.code) AS code, o.old_price, n.new_price,
                 o.source IS NOT NULL AS on_old, n.source IS NOT NULL AS on_new
          FROM o FULL OUTER JOIN n ON o.source = n.source AND o.code = n.code)
    SELECT source, code,
           CASE WHEN on_old AND NOT on_new THEN 'removed' WHEN on_new AND NOT on_old THEN 'added' ELSE 'changed' END AS status,
           old_price, new_price
    FROM j WHERE NOT (on_old AND on_new) OR old_price IS DISTINCT FROM new_price"""
