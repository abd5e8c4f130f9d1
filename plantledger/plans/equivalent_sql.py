"""Plain SQL statements of what the ledger jobs return, over the raw tables as views.

Each constant is a self-contained query (DuckDB dialect) reading the views
``settlements``, ``waste_entries``, ``cost_balances`` and ``concepts``. They restate the
jobs' definitions without Spark and serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from plantledger.catalog import COMPANIES, EXCLUDED_MARKETS, TECHNOLOGIES

# The modelled concept codes in wide-table column order (cost concepts, then market
# concepts, each in binary order of the code), with their column names.
MODELLED_CONCEPTS = [
    ("AMONIACO", "amoniaco"), ("ATR", "atr"), ("BONO_SOCIAL_PEGO", "bono_social_pego"),
    ("CALIZAS", "calizas"), ("CANON HID", "canon_hid"), ("CANON_CONCESION", "canon_concesion"),
    ("CANON_HID_CATALUÑA", "canon_hid_cataluna"), ("CANON_NC_CATALUÑA", "canon_nc_cataluna"),
    ("CANON_NC_EST", "canon_nc_est"), ("CENTIMO_VERDE", "centimo_verde"),
    ("COSTE_COMBUSTIBLE", "coste_combustible"), ("IMPUESTO ELECT", "impuesto_elect"),
    ("LUBRICANTES", "lubricantes"), ("OTROS", "otros"), ("PEAJE GEN", "peaje_gen"),
    ("RELIQ_CANON_NC_CATALUÑA", "reliq_canon_nc_cataluna"), ("SERV_GEST_RES", "serv_gest_res"),
    ("TASAS_MEDIOAMB", "tasas_medioamb"), ("TASA_ARAGON", "tasa_aragon"),
    ("A. No Cobrados", "a_no_cobrados"), ("Ajuste", "ajuste"), ("Banda", "banda"),
    ("Bilateral", "bilateral"), ("D. Medida Contador", "d_medida_contador"),
    ("G. Desvios", "g_desvios"), ("G. Potencia LP", "g_potencia_lp"),
    ("G. Potencia MP", "g_potencia_mp"), ("I. G. Desvíos y Terciaria", "i_g_desvios_y_terciaria"),
    ("I. R. Cobertura", "i_r_cobertura"), ("I. Res. Pot. Adicional", "i_res_pot_adicional"),
    ("M. Diario", "m_diario"), ("M. Intradiario Continuo", "m_intradiario_continuo"),
    ("M. Intradiarios", "m_intradiarios"), ("R. Cobertura", "r_cobertura"),
    ("R. Secundaria", "r_secundaria"), ("Redespachos", "redespachos"),
    ("Res. Pot. Adicional", "res_pot_adicional"), ("S. Regulacion", "s_regulacion"),
    ("S. Res. Pot. Adicional", "s_res_pot_adicional"), ("Terciaria", "terciaria"), ("VCF", "vcf"),
]
COST_COLUMNS = [name for _, name in MODELLED_CONCEPTS[:19]]
MODELLED_COLUMNS = [name for _, name in MODELLED_CONCEPTS]


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_DMY = r"'^(\d{1,2})[/.-](\d{1,2})[/.-](\d{4})(\s.*)?$'"
DAY_FIRST_DATE = (
    f"try_cast(regexp_extract(fc_periodo, {_DMY}, 3) || '-' || "
    f"lpad(regexp_extract(fc_periodo, {_DMY}, 2), 2, '0') || '-' || "
    f"lpad(regexp_extract(fc_periodo, {_DMY}, 1), 2, '0') as date)"
)

_STUDIED_LINES = f"""
lines as (
  select id_upr as unit, id_grupo_empresarial as company, id_tecnologia as technology,
         id_mercado_electrico as market, i_v_tot + i_c_tot as net_euros, q_v_tot + q_c_tot as net_mwh,
         {DAY_FIRST_DATE} as day
  from settlements
),
studied as (
  select *, cast(year(day) * 100 + month(day) as integer) as month from lines
  where technology in ({_quoted(TECHNOLOGIES)}) and company in ({_quoted(COMPANIES)})
    and market not in ({_quoted(EXCLUDED_MARKETS)}) and day is not null
),
amounts as (
  select month, unit, company, technology, market, cast(sum(net_euros) as decimal(29,2)) as value,
         'EUROS' as measure
  from studied where net_euros is not null and net_euros <> 0 group by all
),
energy as (
  select month, unit, company, technology, market, cast(sum(net_mwh) as decimal(29,3)) as value,
         'MWH' as measure
  from studied where net_mwh is not null and net_mwh <> 0
    and market in (select market from amounts) group by all
)"""

_COSTS = f"""
waste as (
  select cast(year(p) * 100 + month(p) as integer) as month, id_nodo as unit, 'NC' as technology,
         'EMPRESA1' as company, 'ESPAÑA' as area, id_cuenta as concept, -cast(valor as double) as value,
         'EUROS' as measure
  from (select *, try_strptime(fc_periodo, '%d/%m/%Y')::date as p from waste_entries)
  where id_unidad = 'EUROS' and valor is not null and valor <> 0 and p is not null
),
parsed as (
  select *, try_cast(try_cast(replace(trim(valor), ',', '.') as double) as decimal(28,6)) as amount
  from cost_balances
),
balances as (
  select cast(version as integer) as month, id_upr as unit, id_e4e_nodo as node,
         id_concepto_ctrl as concept, sum(amount) as balance, max(id_grupo_empresarial) as company,
         max(id_tecnologia) as technology,
         max(case when id_area_sistema = 'PORTUGAL' then 'PORTUGAL'
                  when id_area_sistema is not null then 'ESPAÑA' end) as area,
         max(id_unidad) as measure
  from parsed
  where id_upr is not null and id_upr <> '' and amount is not null
    and id_tecnologia in ({_quoted(TECHNOLOGIES)})
    and (id_concepto_ctrl is null
         or id_concepto_ctrl not in (select concept from concepts where denied))
  group by 1, 2, 3, 4
),
accounting as (
  select month, unit, node, concept, company, technology, area,
         cast(balance - coalesce(lag(balance) over (
              partition by unit, node, concept, month // 100 order by month), 0) as decimal(38,6)) as value,
         measure
  from balances
)"""

_AREA_LOOKUP = """area_lookup as (
  select unit, coalesce(max(area), 'ESPAÑA') as area from (
    select unit, area from accounting union all select unit, area from waste
    union all select unit, null as area from amounts) group by unit
)"""

_LEDGER = f"""
{_STUDIED_LINES},
{_COSTS},
{_AREA_LOOKUP},
stacked as (
  select month, unit, technology, company, concept, cast(value as decimal(38,6)) as value from accounting
  union all
  select month, unit, technology, company, market, cast(value as decimal(38,6)) from amounts
  union all
  select month, unit, technology, company, concept, cast(value as decimal(38,6)) from waste
),
ledger as (
  select s.month, s.unit, s.technology, s.company, l.area, s.concept, s.value
  from stacked s left join area_lookup l using (unit) where s.company = 'EMPRESA1'
)"""

_CELLS = ",\n    ".join(
    "cast(sum(value) filter (where concept = '{}') as decimal(38,6)) as {}".format(
        code.replace("'", "''"), name)
    for code, name in MODELLED_CONCEPTS
)

_MODEL_TABLE = f"""
{_LEDGER},
production as (
  select month, unit, technology, cast(sum(value) as decimal(38,3)) as power_mwh
  from energy where company = 'EMPRESA1' group by all
),
wide as (
  select month, unit, technology,
    {_CELLS}
  from ledger group by month, unit, technology
),
model_table as (
  select w.*, p.power_mwh from wide w left join production p using (month, unit, technology)
)"""


def _sum_of(columns) -> str:
    return " + ".join(f"coalesce({c}, 0)" for c in columns)


_TECH_NUMBER = "cast(list_position([{}], technology) as integer)".format(_quoted(TECHNOLOGIES))

_MARGINS = f"""
{_MODEL_TABLE},
margins as (
  select month, unit, technology, {_TECH_NUMBER} as num_tech,
         cast(coalesce(power_mwh, 0) as double) as power_mwh,
         cast({_sum_of(MODELLED_COLUMNS)} as double) as integral_margin
  from model_table
),
costs as (
  select month, unit, technology, cast(coalesce(power_mwh, 0) as double) as power_mwh,
         cast({_sum_of(COST_COLUMNS)} as double) as integral_costs
  from model_table
)"""


def _z(column: str) -> str:
    return (f"(stddev_pop_{column} = 0 or abs(round((cast({column} as double) - mean_{column}) / "
            f"stddev_pop_{column}, 9)) < 2)")


_TRAINING = f"""
{_MARGINS},
numbered as (select *, {_TECH_NUMBER} as num_tech from costs),
cost_stats as (
  select avg(month) as mean_month, stddev_pop(month) as stddev_pop_month,
         avg(power_mwh) as mean_power_mwh, stddev_pop(power_mwh) as stddev_pop_power_mwh,
         avg(integral_costs) as mean_integral_costs, stddev_pop(integral_costs) as stddev_pop_integral_costs,
         avg(num_tech) as mean_num_tech, stddev_pop(num_tech) as stddev_pop_num_tech
  from numbered
),
training as (
  select month, unit, technology, num_tech, power_mwh, integral_costs as cost
  from numbered, cost_stats
  where {_z('month')} and {_z('power_mwh')} and {_z('integral_costs')}
    and {_z('num_tech')}
    and power_mwh > 0 and integral_costs < 0 and technology not in ('BX', 'BP')
)"""

_SPLIT = f"""
{_TRAINING},
hashed as (
  select *, ('0x' || substr(md5(unit || '|' || cast(month as varchar)), 1, 8))::ubigint as h from training
),
split as (
  select *, h % 10 = 0 as is_test, case when h % 10 <> 0 then cast((h // 10) % 5 as integer) end as fold
  from hashed
)"""

SETTLEMENT_AMOUNTS = f"with {_STUDIED_LINES}\nselect * from amounts"

SETTLEMENT_ENERGY = f"with {_STUDIED_LINES}\nselect * from energy"

SETTLED_MARKETS = f"""with {_STUDIED_LINES}
select market, count(distinct month) as months, count(*) as rows from amounts group by market"""

SETTLEMENT_CODES = """
select 'id_tecnologia' as field, id_tecnologia as code, count(*) as lines from settlements group by 2
union all
select 'id_grupo_empresarial', id_grupo_empresarial, count(*) from settlements group by 2
union all
select 'id_mercado_electrico', id_mercado_electrico, count(*) from settlements group by 2"""

SETTLEMENT_BAD_DATES = f"""
select fc_periodo, count(*) as lines, cast(coalesce(sum(i_v_tot + i_c_tot), 0) as decimal(29,2)) as money
from settlements where {DAY_FIRST_DATE} is null group by fc_periodo"""

TECHNOLOGY_RANKING = f"""with {_STUDIED_LINES},
totals as (select technology, cast(sum(value) as decimal(38,2)) as total from amounts
           where month between 201801 and 201812 group by technology)
select technology, total, cast(row_number() over (order by total desc, technology) as integer) as rank
from totals"""

CONCEPT_TREND = f"""with {_STUDIED_LINES},
totals as (select month, market, cast(sum(value) as decimal(38,2)) as total from amounts
           where month between 201801 and 201812 group by month, market)
select cast(strptime(cast(month as varchar) || '01', '%Y%m%d') as date) as month_start, market, total
from totals where total > -1000000000 and total < 1000000000"""

_SETTLEMENT_TYPES = [
    ("fc_periodo", "string"), ("id_upr", "string"), ("id_sociedad_agente", "string"),
    ("id_grupo_empresarial", "string"), ("id_tecnologia", "string"), ("id_rdlcn", "string"),
    ("id_mercado_electrico", "string"), ("id_grupo", "string"), ("id_contrato_bilateral", "string"),
    ("q_v_tot", "decimal(18,3)"), ("q_c_tot", "decimal(18,3)"), ("i_v_tot", "decimal(18,2)"),
    ("i_c_tot", "decimal(18,2)"), ("fc_extraccion", "string"), ("fc_carga", "string"),
]

PROFILE_SETTLEMENTS = "\nunion all\n".join(
    f"select cast({i + 1} as integer) as position, '{name}' as column_name, '{kind}' as data_type, "
    f"count(*) as rows, count(*) - count({name}) as nulls, count(distinct {name}) as distinct_values "
    f"from settlements"
    for i, (name, kind) in enumerate(_SETTLEMENT_TYPES)
)

SETTLEMENT_LEDGER_UPSERT = SETTLEMENT_AMOUNTS

WASTE_COSTS = f"with {_COSTS}\nselect * from waste"

ACCOUNTING_COSTS = f"with {_COSTS}\nselect * from accounting"

BALANCE_QUARANTINE = """
select cast(version as integer) as version, id_upr, id_e4e_nodo, id_concepto_ctrl, valor,
       case when id_upr is null or id_upr = '' then 'unit' else 'value' end as reason
from cost_balances
where id_upr is null or id_upr = ''
   or try_cast(try_cast(replace(trim(valor), ',', '.') as double) as decimal(28,6)) is null"""

UNIT_AREA_LOOKUP = f"with {_STUDIED_LINES},\n{_COSTS},\n{_AREA_LOOKUP}\nselect * from area_lookup"

INTEGRATED_LEDGER = f"with {_LEDGER}\nselect * from ledger"

LEDGER_CONTROL_TOTAL = f"""with {_LEDGER}
select count(*) as rows, cast(sum(value) as decimal(38,6)) as total,
       cast(coalesce(sum(cast(trunc(coalesce(value, 0)) as bigint)), 0) as bigint) as whole_euros,
       count(*) filter (where value < 0) as negative_rows
from ledger"""

MODEL_TABLE = f"with {_MODEL_TABLE}\nselect * from model_table"

LEDGER_RECONCILIATION = f"""with {_MODEL_TABLE}
select 'settlement_amounts' as stage, count(*) as rows,
       cast(coalesce(sum(value), 0) as decimal(38,6)) as total from amounts where company = 'EMPRESA1'
union all select 'accounting_costs', count(*), cast(coalesce(sum(value), 0) as decimal(38,6))
  from accounting where company = 'EMPRESA1'
union all select 'waste_costs', count(*), cast(coalesce(sum(cast(value as decimal(38,6))), 0) as decimal(38,6))
  from waste where company = 'EMPRESA1'
union all select 'integrated_ledger', count(*), cast(coalesce(sum(value), 0) as decimal(38,6)) from ledger
union all select 'model_table',
  cast(sum({' + '.join(f'({c} is not null)::bigint' for c in MODELLED_COLUMNS)}) as bigint),
  cast(coalesce(sum({_sum_of(MODELLED_COLUMNS)}), 0) as decimal(38,6)) from model_table"""

PRODUCTION_PROFILE = f"""with {_STUDIED_LINES},
p as (select month, unit, technology, cast(sum(value) as double) as x
      from energy where company = 'EMPRESA1' group by all)
select 'count' as statistic, cast(count(x) as double) as value from p
union all select 'mean', avg(x) from p
union all select 'std', case when count(x) >= 2 then stddev_samp(x) end from p
union all select 'min', min(x) from p
union all select '25%', quantile_cont(x, 0.25) from p
union all select '50%', quantile_cont(x, 0.5) from p
union all select '75%', quantile_cont(x, 0.75) from p
union all select 'max', max(x) from p"""

INTEGRAL_MARGIN = f"with {_MARGINS}\nselect * from margins"

INTEGRAL_COSTS = f"with {_MARGINS}\nselect * from costs"

MARGIN_OUTLIER_FILTER = f"""with {_MARGINS},
s as (select avg(power_mwh) as mean_power_mwh, stddev_pop(power_mwh) as stddev_pop_power_mwh,
             avg(integral_margin) as mean_integral_margin,
             stddev_pop(integral_margin) as stddev_pop_integral_margin,
             avg(num_tech) as mean_num_tech, stddev_pop(num_tech) as stddev_pop_num_tech from margins)
select month, unit, technology, num_tech, power_mwh, integral_margin from margins, s
where {_z('power_mwh')} and {_z('integral_margin')} and {_z('num_tech')}"""

EXTREME_MARGINS = f"""with {_MARGINS},
ranked as (
  select *, row_number() over (order by integral_margin desc, month, unit) as top_pos,
            row_number() over (order by integral_margin asc, month, unit) as bottom_pos
  from margins)
select month, unit, technology, num_tech, power_mwh, integral_margin, 'top' as "end",
       cast(top_pos as integer) as position from ranked where top_pos <= 5
union all
select month, unit, technology, num_tech, power_mwh, integral_margin, 'bottom',
       cast(bottom_pos as integer) from ranked where bottom_pos <= 3"""

COST_TRAINING_SET = f"with {_TRAINING}\nselect * from training"

TECHNOLOGY_MONTHLY = f"""with {_TRAINING}
select month, technology, num_tech, sum(cost) as cost, sum(power_mwh) as power_mwh, count(*) as units
from training group by month, technology, num_tech"""

TECHNOLOGY_SERIES = f"""with {_TRAINING}
select cast(strptime(cast(month as varchar) || '01', '%Y%m%d') as date) as month_start, unit, cost, power_mwh
from training where technology = 'GN'"""

FORECAST_FEATURES = f"""with {_MARGINS},
kept as (select * from costs where integral_costs <= 0),
months as (select month, cast(dense_rank() over (order by month) as integer) as month_index
           from (select distinct month from kept)),
f as (
  select k.month, k.unit, k.technology, k.power_mwh, cast(k.month // 100 as integer) as year,
         cast(k.month % 100 as integer) as month_of_year, m.month_index,
         {', '.join(f"cast(k.technology = '{t}' as integer) as {t}" for t in TECHNOLOGIES)},
         k.integral_costs as cost
  from kept k join months m using (month)
)
select f.month, f.unit, f.technology, f.power_mwh, f.year, f.month_of_year, f.month_index,
       {', '.join(f"f.{t}" for t in TECHNOLOGIES)}, p.cost as cost_lag_1, f.cost
from f join f as p on p.unit = f.unit and p.technology = f.technology
  and p.month = case when f.month % 100 = 1 then f.month - 89 else f.month - 1 end"""

COST_SPLIT = f"with {_SPLIT}\nselect month, unit, technology, is_test, fold from split"

# A one-feature-at-a-time restatement is not possible for three features, so the
# least-squares fit is written out with the centred normal equations solved by Cramer's rule.
LINEAR_COST_MODEL = f"""with {_SPLIT},
tr as (select * from split where not is_test),
m as (select avg(cast(month as double)) as m1, avg(cast(num_tech as double)) as m2, avg(power_mwh) as m3,
             avg(cost) as my from tr),
c as (
  select sum((month - m1) * (month - m1)) as a11, sum((month - m1) * (num_tech - m2)) as a12,
         sum((month - m1) * (power_mwh - m3)) as a13, sum((num_tech - m2) * (num_tech - m2)) as a22,
         sum((num_tech - m2) * (power_mwh - m3)) as a23, sum((power_mwh - m3) * (power_mwh - m3)) as a33,
         sum((month - m1) * (cost - my)) as b1, sum((num_tech - m2) * (cost - my)) as b2,
         sum((power_mwh - m3) * (cost - my)) as b3
  from tr, m),
d as (select *, a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13)
                + a13 * (a12 * a23 - a22 * a13) as det from c),
coef as (
  select (b1 * (a22 * a33 - a23 * a23) - a12 * (b2 * a33 - a23 * b3) + a13 * (b2 * a23 - a22 * b3)) / det as w1,
         (a11 * (b2 * a33 - a23 * b3) - b1 * (a12 * a33 - a23 * a13) + a13 * (a12 * b3 - b2 * a13)) / det as w2,
         (a11 * (a22 * b3 - b2 * a23) - a12 * (a12 * b3 - b2 * a13) + b1 * (a12 * a23 - a22 * a13)) / det as w3
  from d),
p as (
  select s.month, s.unit, s.technology, s.cost,
         my + w1 * (s.month - m1) + w2 * (s.num_tech - m2) + w3 * (s.power_mwh - m3) as prediction
  from split s, m, coef where s.is_test)
select month, unit, technology, cost, prediction, cost - prediction as residual from p"""

ABSOLUTE_ERROR = f"""{LINEAR_COST_MODEL.rsplit('select month, unit, technology, cost, prediction', 1)[0]}
select count(*) as rows, avg(abs(cost - prediction)) as mae, avg(cost) as mean_cost,
       cast(case when avg(cost) <> 0 then round_even(100 * avg(abs(cost - prediction)) / abs(avg(cost)), 0) end
            as bigint) as mae_pct
from p"""

SQUARED_ERROR = f"""{LINEAR_COST_MODEL.rsplit('select month, unit, technology, cost, prediction', 1)[0]}
select count(*) as rows, avg((cost - prediction) * (cost - prediction)) as mse,
       sqrt(avg((cost - prediction) * (cost - prediction))) as rmse, avg(cost) as mean_cost,
       cast(case when avg(cost) <> 0 then round_even(100 * avg((cost - prediction) * (cost - prediction))
            / (avg(cost) * avg(cost)), 0) end as bigint) as mse_pct
from p"""

KNN_COST_MODEL = f"""with {_SPLIT},
tr as (select * from split where not is_test),
te as (select * from split where is_test),
pairs as (
  select te.month, te.unit, te.technology, te.cost, tr.cost as neighbour_cost,
         row_number() over (partition by te.month, te.unit, te.technology
            order by (te.month - tr.month) * (te.month - tr.month)
                     + (te.num_tech - tr.num_tech) * (te.num_tech - tr.num_tech)
                     + (te.power_mwh - tr.power_mwh) * (te.power_mwh - tr.power_mwh), tr.unit, tr.month) as r
  from te, tr)
select month, unit, technology, cost, avg(neighbour_cost) as prediction, cost - avg(neighbour_cost) as residual
from pairs where r <= 15 group by month, unit, technology, cost"""


RESIDUAL_HISTOGRAM = f"""{LINEAR_COST_MODEL.rsplit('select month, unit, technology, cost, prediction', 1)[0]},
r as (select cost - prediction as x from p),
b as (select min(x) as lo, max(x) as hi, (max(x) - min(x)) / 50 as width from r),
bins as (select cast(range as integer) as bin from range(1, 51))
select bins.bin, lo + (bins.bin - 1) * width as lower, lo + bins.bin * width as upper,
       count(r.x) filter (where (width > 0 and r.x >= lo + (bins.bin - 1) * width and r.x < lo + bins.bin * width)
                           or (bins.bin = 50 and width > 0 and r.x = hi)
                           or (width = 0 and bins.bin = 1)) as rows
from bins, b, r group by bins.bin, lo, width"""

_KNN_FEATURES_D2 = ("(q.month - t.month) * (q.month - t.month) + (q.num_tech - t.num_tech) * (q.num_tech - t.num_tech)"
                    " + (q.power_mwh - t.power_mwh) * (q.power_mwh - t.power_mwh)")

KNN_GRID_SEARCH = f"""with {_SPLIT},
tr as (select * from split where not is_test),
te as (select * from split where is_test),
cv_pairs as (
  select q.month, q.unit, q.technology, q.fold, q.cost, t.cost as nc,
         row_number() over (partition by q.month, q.unit, q.technology
                            order by {_KNN_FEATURES_D2}, t.unit, t.month) as rn
  from tr q join tr t on t.fold <> q.fold),
test_pairs as (
  select q.month, q.unit, q.technology, q.cost, t.cost as nc,
         row_number() over (partition by q.month, q.unit, q.technology
                            order by {_KNN_FEATURES_D2}, t.unit, t.month) as rn
  from te q, tr t),
ks as (select cast(range as integer) as k from range(3, 50)),
cv_pred as (select k, month, unit, technology, fold, cost, avg(nc) as prediction
            from cv_pairs, ks where rn <= k group by all),
cv as (select k, avg(mae) as cv_mae from (
         select k, fold, avg(abs(cost - prediction)) as mae from cv_pred group by k, fold) group by k),
test_pred as (select k, month, unit, technology, cost, avg(nc) as prediction
              from test_pairs, ks where rn <= k group by all),
test as (select k, avg(abs(cost - prediction)) as test_mae from test_pred group by k),
ranked as (select cv.k, cv.cv_mae, row_number() over (order by cv.cv_mae, cv.k) = 1 as best, test.test_mae
           from cv left join test using (k))
select k, cv_mae, best, case when best then test_mae end as test_mae from ranked"""

_FORECAST = FORECAST_FEATURES.split("select f.month, f.unit", 1)[0].rstrip()
_FORECAST_ROWS = "select f.month, f.unit" + FORECAST_FEATURES.split("select f.month, f.unit", 1)[1]
_SCALED_NAMES = ["power_mwh", "year", "month_of_year", "month_index", "CI", "EB", "GN", "HN", "LN", "NC",
                 "cost_lag_1", "BP", "BX"]

SCALED_FEATURES = f"""{_FORECAST},
ff as ({_FORECAST_ROWS}),
hashed as (select *, ('0x' || substr(md5(unit || '|' || cast(month as varchar)), 1, 8))::ubigint as h from ff),
split as (select *, h % 10 = 0 as is_test,
                 case when h % 10 <> 0 then cast((h // 10) % 5 as integer) end as fold from hashed),
stats as (select {', '.join(f'avg({c}) as m_{c}, stddev_pop({c}) as s_{c}' for c in _SCALED_NAMES)}
          from split where not is_test)
select month, unit, technology, is_test, fold,
       {', '.join(f'case when s_{c} = 0 or s_{c} is null then 0.0 else ({c} - m_{c}) / s_{c} end as {c}'
                  for c in _SCALED_NAMES)},
       cost
from split, stats"""

_EXPORT_TEXT = ("select cast(month as varchar) as month, unit, company, technology, market, "
                "replace(cast(value as varchar), '.', ',') as value, measure from {}")

SETTLEMENT_FILE_EXPORTS = (f"with {_STUDIED_LINES}\n" + _EXPORT_TEXT.format("amounts")
                           + "\nunion all\n" + _EXPORT_TEXT.format("energy"))

SETTLEMENT_STREAM_LEDGER = f"""with {_STUDIED_LINES}
select month, unit, company, technology, market, measure, cast(value as decimal(29,3)) as value from amounts
union all
select month, unit, company, technology, market, measure, cast(value as decimal(29,3)) from energy"""

SETTLEMENT_CSV_INGEST = "select * from settlements"

WASTE_WORKBOOK_INGEST = "select * from waste_entries"

COST_WORKBOOK_INGEST = "select * from cost_balances"

LEDGER_LATIN1_INGEST = INTEGRATED_LEDGER

MODEL_TABLE_EXPORT = MODEL_TABLE

LEDGER_REFRESH = MODEL_TABLE

_CORRELATED = MODELLED_COLUMNS + ["power_mwh", "integral_margin"]

CONCEPT_CORRELATION = f"""with {_MODEL_TABLE},
filled as (
  select row_number() over () as rid,
         {', '.join(f'cast(coalesce({c}, 0) as double) as {c}' for c in MODELLED_COLUMNS)},
         cast(coalesce(power_mwh, 0) as double) as power_mwh,
         cast({_sum_of(MODELLED_COLUMNS)} as double) as integral_margin
  from model_table),
long as (unpivot filled on {', '.join(_CORRELATED)} into name col value v),
pairs as (select a.col as col_a, b.col as col_b, a.v as x, b.v as y from long a join long b using (rid))
select col_a, col_b,
       case when var_pop(x) = 0 or var_pop(y) = 0 then null else corr(x, y) end as r
from pairs group by col_a, col_b"""

LATE_SETTLEMENT_LINES = f"""with lines as (
  select id_tecnologia as technology, id_grupo_empresarial as company, id_mercado_electrico as market,
         cast((i_v_tot * 100) as bigint) + cast((i_c_tot * 100) as bigint) as net_cents,
         {DAY_FIRST_DATE} as day, try_strptime(fc_carga, '%d/%m/%Y %H:%M:%S') as loaded_at
  from settlements)
select cast(year(day) * 100 + month(day) as integer) as month,
       cast((year(loaded_at) * 12 + month(loaded_at)) - (year(day) * 12 + month(day)) as integer) as months_late,
       count(*) as lines, cast(cast(coalesce(sum(net_cents), 0) as decimal(38,0)) * 0.01 as decimal(29,2)) as net_euros
from lines
where technology in ({_quoted(TECHNOLOGIES)}) and company in ({_quoted(COMPANIES)})
  and market not in ({_quoted(EXCLUDED_MARKETS)}) and day is not null and loaded_at is not null
group by 1, 2"""

BALANCE_GAPS = f"""with {_COSTS.split('balances as (', 1)[0].rstrip().rstrip(',')},
months as (
  select distinct id_upr as unit, id_e4e_nodo as node, id_concepto_ctrl as concept, cast(version as integer) as month
  from parsed
  where id_upr is not null and id_upr <> '' and amount is not null
    and id_tecnologia in ({_quoted(TECHNOLOGIES)})
    and (id_concepto_ctrl is null or id_concepto_ctrl not in (select concept from concepts where denied)))
select unit, node, concept, cast(month // 100 as integer) as year, min(month) as first_month,
       max(month) as last_month, count(*) as months_present,
       cast(max(month) - min(month) + 1 - count(*) as bigint) as months_missing
from months group by unit, node, concept, month // 100"""

MARGIN_REPORT = f"""with {_MODEL_TABLE},
report_rows as (
  select area, technology, unit, month // 100 as year, month,
         {" + ".join(f"coalesce({c}, 0)" for c in MODELLED_COLUMNS[19:])} as revenue,
         {" + ".join(f"coalesce({c}, 0)" for c in COST_COLUMNS)} as costs, coalesce(power_mwh, 0) as power
  from model_table left join area_lookup using (unit)
),
report_groups as (
  select 'company' as level, null as area, null as technology, null as unit, year, month, revenue, costs, power from report_rows
  union all select 'area', area, null, null, year, month, revenue, costs, power from report_rows
  union all select 'technology', null, technology, null, year, month, revenue, costs, power from report_rows
  union all select 'unit', area, technology, unit, year, month, revenue, costs, power from report_rows
),
report_periods as (
  select * from report_groups union all select * replace (null as month) from report_groups
)
select level, area, technology, unit, cast(year as integer) as year, cast(month as integer) as month,
       cast(sum(revenue) as decimal(38,6)) as revenue, cast(sum(costs) as decimal(38,6)) as costs,
       cast(sum(revenue) + sum(costs) as decimal(38,6)) as margin, cast(sum(power) as decimal(38,3)) as power_mwh,
       sum(revenue)::double / nullif(sum(power), 0)::double as unit_revenue,
       sum(costs)::double / nullif(sum(power), 0)::double as unit_cost,
       (sum(revenue) + sum(costs))::double / nullif(sum(power), 0)::double as unit_margin
from report_periods group by level, area, technology, unit, year, month"""

SETTLEMENT_DAILY_PROFILE = f"""with {_STUDIED_LINES},
counted as (
  select *, coalesce(net_euros <> 0, false) as money,
         coalesce(net_mwh <> 0, false) and market in (select market from amounts) as power
  from studied
),
daily as (
  select day, unit, market, count(*) as lines,
         cast(coalesce(sum(net_euros) filter (money), 0) as decimal(29,2)) as euros,
         cast(coalesce(sum(net_mwh) filter (power), 0) as decimal(29,3)) as mwh
  from counted where money or power group by day, unit, market
)
select day, unit, market, lines, euros, mwh, lines / sum(lines) over (partition by day) as day_share from daily"""

SETTLEMENT_LEDGER_HISTORY = f"""with {_STUDIED_LINES.replace("from settlements", ", try_strptime(fc_carga, '%d/%m/%Y %H:%M:%S') as loaded_at from settlements", 1)},
loads as (
  select month, unit, company, technology, market, loaded_at, count(*) as lines, sum(net_euros) as change
  from studied where net_euros <> 0 group by all
)
select month, unit, company, technology, market, loaded_at as valid_from, lead(loaded_at) over figure as valid_to,
       lines, cast(change as decimal(29,2)) as change, cast(sum(change) over figure as decimal(29,2)) as value
from loads
window figure as (partition by month, unit, company, technology, market order by loaded_at nulls first)"""

SETTLEMENT_PRICE_CHECK = f"""with priced as (
  select {DAY_FIRST_DATE} as day, id_upr as unit, id_grupo_empresarial as company, id_tecnologia as technology,
         id_mercado_electrico as market, i_v_tot + i_c_tot as euros, q_v_tot + q_c_tot as mwh,
         euros::double / nullif(mwh, 0)::double as price
  from settlements where euros <> 0 and mwh <> 0 and day is not null
),
judged as (
  select *, avg(price) over market_month as market_price, stddev_pop(price) over market_month as deviation
  from priced window market_month as (partition by market, year(day), month(day))
)
select day, unit, company, technology, market, euros, mwh, price, market_price,
       round((price - market_price) / nullif(deviation, 0), 9) as z,
       euros::double - market_price * mwh::double as difference
from judged where deviation > 0 and abs(round((price - market_price) / nullif(deviation, 0), 9)) >= 2"""

ACCRUED_COSTS = f"""with {_STUDIED_LINES},
{_COSTS},
produced as (select month, unit, greatest(sum(value), 0)::double as mwh from energy group by month, unit),
covered as (
  select a.* exclude (month), month as booked_month,
         unnest(range(coalesce(lag(month) over (partition by unit, node, concept, month // 100 order by month),
                               month // 100 * 100) + 1, month + 1))::integer as month
  from accounting a
),
weighed as (
  select c.*, coalesce(mwh, 0) as mwh, sum(coalesce(mwh, 0)) over one_cost as all_mwh, count(*) over one_cost as months
  from covered c left join produced using (month, unit)
  window one_cost as (partition by unit, node, concept, booked_month)
)
select month, unit, node, concept, booked_month, company, technology, area,
       value::double * case when all_mwh > 0 then mwh / all_mwh else 1 / months end as value
from weighed"""

_COST_CELLS = " union all ".join(
    f"select technology, '{code}' as concept, {column} as cost, coalesce(power_mwh, 0)::double as mwh from model_table"
    for code, column in MODELLED_CONCEPTS[:19])

COST_STRUCTURE = f"""with {_MODEL_TABLE},
cells as (
  {_COST_CELLS}
  union all select technology, 'total', {_sum_of(COST_COLUMNS)}, coalesce(power_mwh, 0)::double from model_table
),
sums as (
  select technology, concept, count(*) as n, count(cost) as booked, avg(coalesce(cost, 0)::double) as y, avg(mwh) as x,
         covar_pop(coalesce(cost, 0)::double, mwh) as xy, var_pop(mwh) as xx, var_pop(coalesce(cost, 0)::double) as yy
  from cells group by technology, concept
)
select technology, concept, n as plant_months, case when xx > 0 then y - xy / xx * x else y end as fixed_cost,
       case when xx > 0 then xy / xx end as cost_per_mwh, case when xx > 0 and yy > 0 then xy * xy / xx / yy end as r2
from sums where booked > 0"""
