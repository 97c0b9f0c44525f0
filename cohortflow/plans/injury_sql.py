"""Reference SQL of the kidney-injury stages (DuckDB, views named after the input tables)."""

TIMELINE_CTES = """
with draws as (
    select hadm_id, charttime, round(creatinine * 1000000)::BIGINT as c
    from pivoted_lab
    where charttime is not null and creatinine > 0.01 and creatinine < 20
),
lows as (
    select a.hadm_id, a.charttime, max(a.c) as c,
           min(b.c) filter (where b.charttime >= a.charttime - interval 48 hours) as low2, min(b.c) as low7
    from draws a
    join draws b on b.hadm_id = a.hadm_id and b.charttime between a.charttime - interval 168 hours and a.charttime
    group by 1, 2
),
creatinine_timeline as (
    select d.icustay_id, l.charttime, date_diff('hour', d.intime, l.charttime)::BIGINT as los_icu_hour,
           c / 1000000.0::DOUBLE as creatinine, low2 / 1000000.0::DOUBLE as low_48h, low7 / 1000000.0::DOUBLE as low_7d,
           greatest(
               case when c * 10 >= low7 * 15 or c - low2 >= 300000 then case when c >= 4000000 then 3 else 1 end else 0 end,
               case when c >= low7 * 3 then 3 when c >= low7 * 2 then 2 else 0 end
           )::BIGINT as stage
    from lows l join icustay_detail d on d.hadm_id = l.hadm_id
),
charted as (
    select d.icustay_id, date_diff('hour', d.intime, u.charttime)::BIGINT as h,
           sum(round(u.value * 1000000)::BIGINT)::HUGEINT as s
    from urineoutput u join icustay_detail d on d.icustay_id = u.icustay_id
    where u.charttime is not null and u.value >= 0
    group by 1, 2
),
weights as (
    select d.icustay_id, case when hw.weight between 20 and 310 then hw.weight else 79.0 end as kg
    from icustay_detail d left join heightweight hw on hw.icustay_id = d.icustay_id
),
totals as (
    select a.icustay_id, a.h,
           case when f.h <= a.h - 5 then sum(b.s) filter (where b.h > a.h - 6) end as s6,
           case when f.h <= a.h - 11 then sum(b.s) filter (where b.h > a.h - 12) end as s12,
           case when f.h <= a.h - 23 then sum(b.s) end as s24
    from charted a
    join charted b on b.icustay_id = a.icustay_id and b.h between a.h - 23 and a.h
    join (select icustay_id, min(h) as h from charted group by 1) f on f.icustay_id = a.icustay_id
    group by a.icustay_id, a.h, f.h
),
urine_timeline as (
    select t.icustay_id, h as los_icu_hour,
           s6::DOUBLE / 1000000 / (6 * kg) as rate_6h,
           s12::DOUBLE / 1000000 / (12 * kg) as rate_12h,
           s24::DOUBLE / 1000000 / (24 * kg) as rate_24h,
           (case when s6 is null then null
                 when s12 = 0 or s24 * 10 < 72 * round(kg * 1000000)::HUGEINT then 3
                 when s12 < 6 * round(kg * 1000000)::HUGEINT then 2
                 when s6 < 3 * round(kg * 1000000)::HUGEINT then 1
                 else 0 end)::BIGINT as stage
    from totals t join weights w on w.icustay_id = t.icustay_id
)
"""

CREATININE_STAGE_TIMELINE_SQL = TIMELINE_CTES + """
select * from creatinine_timeline
"""

URINE_STAGE_TIMELINE_SQL = TIMELINE_CTES + """
select * from urine_timeline
"""

KIDNEY_INJURY_STAGES_SQL = TIMELINE_CTES + """
, c as (
    select icustay_id, max(stage) filter (where los_icu_hour between 0 and 48) as c2,
           max(stage) filter (where los_icu_hour between 0 and 168) as c7
    from creatinine_timeline group by 1
),
u as (
    select icustay_id, max(stage) filter (where los_icu_hour between 0 and 48) as u2,
           max(stage) filter (where los_icu_hour between 0 and 168) as u7
    from urine_timeline group by 1
)
select d.icustay_id, c2 as creatinine_stage_48hr, u2 as urine_stage_48hr, greatest(c2, u2) as aki_stage_48hr,
       c7 as creatinine_stage_7day, u7 as urine_stage_7day, greatest(c7, u7) as aki_stage_7day
from icustay_detail d left join c on c.icustay_id = d.icustay_id left join u on u.icustay_id = d.icustay_id
"""
