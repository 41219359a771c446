-- uses: report_overview, report_lines
WITH sections AS (
    SELECT branch_cd, snapshot_ts, direction, count(*) AS line_count, concat(
        if(direction = 'increase', '### 📈 일치율 증가 (', '### 📉 일치율 감소 ('), count(*), E'개)\n\n',
        E'| No | 상품코드 | 일치율(어제) | 일치율(오늘) | 변동 | CMS재고 | CMS변동 | WMS수량 | WMS변동 |\n',
        E'|---:|:---------|-------------:|-------------:|-----:|--------:|--------:|--------:|--------:|\n',
        string_agg(line, E'\n' ORDER BY rank_no), E'\n\n'
    ) AS section
    FROM report_lines
    GROUP BY branch_cd, snapshot_ts, direction
)
SELECT branch_cd, snapshot_ts, coalesce(sum(line_count), 0)::BIGINT AS detail_count, overview || E'\n\n' || coalesce(
    E'## ⚠️ 변동 상품 상세\n\n' || string_agg(section, '' ORDER BY direction DESC),
    E'\n✅ **변동 상품 없음** - 재고가 정상입니다.\n\n'
) AS report_body
FROM report_overview LEFT JOIN sections USING (branch_cd, snapshot_ts)
GROUP BY branch_cd, snapshot_ts, overview
