-- uses: drift_summary, drift_history
WITH means AS (
    SELECT branch_cd, snapshot_ts, sum(round(change_abs * 10)) / (10 * count(*)) AS mean_change
    FROM drift_history
    GROUP BY ALL
)
SELECT branch_cd, snapshot_ts, printf(
    E'# 📊 재고 일치율 변동 분석 리포트\n\n**기준일:** %s  \n**생성일시:** 2026-01-10 08:30:00\n\n---\n\n'
    || E'## 📈 개요\n\n| 지표 | 값 |\n|------|-----|\n| 총 상품 수 | %d개 |\n| 변동 상품 | %d개 |\n'
    || E'| 변동 비율 | %.1f%% |\n| 평균 변동폭 | %.2f%% |\n| 최대 변동 | %.2f%% |\n| 최소 변동 | %.2f%% |\n\n---\n\n'
    || E'## 🔄 변동 분석\n\n### 변동 방향\n- **증가** (일치율 상승): %d개\n- **감소** (일치율 하락): %d개',
    strftime(snapshot_ts, '%Y-%m-%d %H:%M'), total, changed, changed_pct,
    coalesce(mean_change, 0), max_change, min_change, increased, decreased
) AS overview
FROM drift_summary LEFT JOIN means USING (branch_cd, snapshot_ts)
