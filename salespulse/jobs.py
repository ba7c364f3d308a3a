"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every function here reads the tables it needs from ``base`` (one Parquet
dataset per table, named after it) and returns the job's result as a lazy
DataFrame; nothing runs until a sink or an action is called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salespulse.config import Thresholds, load_thresholds
from salespulse.operators import activity as _activity
from salespulse.operators import alerts as _alerts
from salespulse.operators import changes as _changes
from salespulse.operators import cleaning as _cleaning
from salespulse.operators import durations as _durations
from salespulse.operators import funnel as _funnel
from salespulse.operators import history as _history
from salespulse.operators import models as _models
from salespulse.operators import profiles as _profiles
from salespulse.operators import reconcile as _reconcile
from salespulse.operators import revenue as _revenue
from salespulse.operators import sensitivity as _sensitivity
from salespulse.operators import sketches as _sketches
from salespulse.operators import trends as _trends
from salespulse.operators import visits as _visits
from salespulse.plans import inputs as _inputs
from salespulse.plans import landing as _landing
from salespulse.plans import report as _report
from salespulse.plans import summary as _summary
from salespulse.plans import weekly_reports as _weekly_reports
from salespulse.session import reliable_checkpoint, run_dir
from salespulse.sources import exports as _exports
from salespulse.streaming import jobs as _streams
from salespulse.streaming import sinks as _sinks
from salespulse.sources.tables import (
    ALERT_THRESHOLDS,
    CLOSED_DEALS,
    CRM_LEADS,
    EXPORT_LINES,
    FIELD_VISITS,
    LEAD_STAGE_CHANGES,
    REP_KPIS,
    REPORT_INPUTS,
    STORE_RESULTS,
    read_table,
    table_path,
)


def thresholds(spark: SparkSession, base: str) -> Thresholds:
    """Alert thresholds from the alert_thresholds table (defaults for names it lacks)."""
    return load_thresholds(read_table(spark, base, ALERT_THRESHOLDS))


# Cleaning


def clean_results(spark: SparkSession, base: str) -> DataFrame:
    """Monthly store results with every measure parsed (unreadable as 0), rows without a valid year dropped."""
    return _cleaning.clean_results(read_table(spark, base, STORE_RESULTS))


def clean_rep_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Rep KPI rows with a period of 7+ characters, every measure parsed (unreadable as 0)."""
    return _cleaning.clean_rep_kpis(read_table(spark, base, REP_KPIS))


def rejected_export_rows(spark: SparkSession, base: str) -> DataFrame:
    """Results and KPI rows that cleaning drops, with the reason, as a quarantine list."""
    return _cleaning.rejected_rows(read_table(spark, base, STORE_RESULTS), read_table(spark, base, REP_KPIS))


def export_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Blank, numeric and unreadable cell counts per measure column of the exports."""
    return _cleaning.export_quality_report(
        read_table(spark, base, STORE_RESULTS),
        read_table(spark, base, REP_KPIS),
        read_table(spark, base, FIELD_VISITS),
        read_table(spark, base, CRM_LEADS),
    )


def results_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Store-year-month keys held more than once in the cleaned results, and whether sales disagree."""
    return _cleaning.results_duplicate_keys(clean_results(spark, base))


def latest_year_results(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned results rows of the greatest year in the whole export."""
    return _trends.latest_year_rows(clean_results(spark, base))


# Funnel


def stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Approved CRM records per store in the lead, demo and sale stages."""
    return _funnel.stage_counts(read_table(spark, base, CRM_LEADS))


def field_potential(spark: SparkSession, base: str) -> DataFrame:
    """Potential drone sales seen in field visits, summed per store."""
    return _funnel.field_potential(read_table(spark, base, FIELD_VISITS))


def store_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Lead, demo and sale counts per store with field potential, as the weekly report shows them."""
    return _funnel.store_funnel(read_table(spark, base, CRM_LEADS), read_table(spark, base, FIELD_VISITS))


def conversion_rates(spark: SparkSession, base: str) -> DataFrame:
    """The store funnel with lead-to-sale and demo-to-sale percentages."""
    return _funnel.conversion_rates(read_table(spark, base, CRM_LEADS), read_table(spark, base, FIELD_VISITS))


def store_funnel_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Approved funnel counts per store and UTC month of lead entry, for trend charts."""
    return _funnel.store_funnel_by_month(read_table(spark, base, CRM_LEADS))


# Series and signals


def sales_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Per store in the latest year: rows, trailing zero-sales rows and the last row's leads."""
    return _trends.sales_streaks(latest_year_results(spark, base))


def store_sales_series(spark: SparkSession, base: str) -> DataFrame:
    """Per store, latest-year month names, sales and leads as arrays in month order."""
    return _trends.store_sales_series(latest_year_results(spark, base))


def rep_kpi_series(spark: SparkSession, base: str) -> DataFrame:
    """Per rep and store, period texts and KPI values in period order."""
    return _trends.rep_kpi_series(clean_rep_kpis(spark, base))


def rep_kpi_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per rep and store with 2+ KPI rows: last two values, their drop in points and whether both are low."""
    return _trends.rep_kpi_trend(clean_rep_kpis(spark, base), thresholds(spark, base))


def store_signals(spark: SparkSession, base: str) -> DataFrame:
    """Latest-year store streaks joined to the store's funnel conversion metrics."""
    return _trends.store_signals(sales_streaks(spark, base), conversion_rates(spark, base))


# Alerts


def all_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The ten red and amber alerts for stores and reps, with metric, value and messages."""
    t = thresholds(spark, base)
    trend = _trends.rep_kpi_trend(clean_rep_kpis(spark, base), t)
    return _alerts.all_alerts(store_signals(spark, base), trend, t)


def _rule(spark: SparkSession, base: str, code: str) -> DataFrame:
    t = thresholds(spark, base)
    rule = _alerts.RULES_BY_CODE[code]
    if rule.grain == _alerts.STORE:
        return _alerts.store_alerts(store_signals(spark, base), t, [code]).select("store", "value")
    trend = _trends.rep_kpi_trend(clean_rep_kpis(spark, base), t)
    return _alerts.rep_alerts(trend, t, [code]).select("rep", "store", "value")


def alert_zero_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Red A1: enough leads and some demos but a rounded lead-to-sale rate of 0."""
    return _rule(spark, base, "A1")


def alert_sales_drought(spark: SparkSession, base: str) -> DataFrame:
    """Red A2: latest-year results end in a critical run of zero-sales months."""
    return _rule(spark, base, "A2")


def alert_sustained_low_kpi(spark: SparkSession, base: str) -> DataFrame:
    """Red A3: a rep's last two KPI values are both under the red level."""
    return _rule(spark, base, "A3")


def alert_no_leads(spark: SparkSession, base: str) -> DataFrame:
    """Red A4: the store's last latest-year results row shows no leads."""
    return _rule(spark, base, "A4")


def alert_kpi_collapse(spark: SparkSession, base: str) -> DataFrame:
    """Red A5: a rep's KPI fell critically between the last two periods."""
    return _rule(spark, base, "A5")


def alert_unconverted_potential(spark: SparkSession, base: str) -> DataFrame:
    """Amber B1: high field potential with a lead-to-sale rate under the amber level."""
    return _rule(spark, base, "B1")


def alert_kpi_decline(spark: SparkSession, base: str) -> DataFrame:
    """Amber B2: a rep's KPI fell moderately between the last two periods."""
    return _rule(spark, base, "B2")


def alert_low_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Amber B3: the rounded lead-to-sale rate lies in the warning band."""
    return _rule(spark, base, "B3")


def alert_sales_pause(spark: SparkSession, base: str) -> DataFrame:
    """Amber B4: a trailing run of zero-sales months short of critical."""
    return _rule(spark, base, "B4")


def alert_demos_not_closing(spark: SparkSession, base: str) -> DataFrame:
    """Amber B5: many demos with a low rounded demo-to-sale rate."""
    return _rule(spark, base, "B5")


def ordered_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts numbered within each level in the dashboard's listing order."""
    return _alerts.ordered_alerts(all_alerts(spark, base))


def alert_counts_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Red and amber alert counts per store, rep alerts included."""
    return _alerts.alert_counts_by_store(all_alerts(spark, base))


def alert_messages(spark: SparkSession, base: str) -> DataFrame:
    """Each alert's rendered title and detail."""
    return _alerts.alert_messages(all_alerts(spark, base))


# Market profiles


def market_profile(spark: SparkSession, base: str) -> DataFrame:
    """All eleven market frequency profiles in one long table, top-8 cuts applied."""
    return _profiles.market_profile(
        read_table(spark, base, CRM_LEADS), read_table(spark, base, FIELD_VISITS), read_table(spark, base, CLOSED_DEALS)
    )


def market_profile_by_store(spark: SparkSession, base: str) -> DataFrame:
    """The market frequency profiles per store, for the dashboard's store filter."""
    return _profiles.market_profile_by_store(
        read_table(spark, base, CRM_LEADS), read_table(spark, base, FIELD_VISITS), read_table(spark, base, CLOSED_DEALS)
    )


def _dimension(spark: SparkSession, base: str, name: str) -> DataFrame:
    d = _profiles.DIMENSIONS_BY_NAME[name]
    return _profiles.dimension_profile(read_table(spark, base, d.table), name)


def profile_customer_type(spark: SparkSession, base: str) -> DataFrame:
    """Prospects by customer type."""
    return _dimension(spark, base, "perfil_cliente")


def profile_product_interest(spark: SparkSession, base: str) -> DataFrame:
    """Top 8 drone models prospects are interested in."""
    return _dimension(spark, base, "interes_dron")


def profile_payment_type(spark: SparkSession, base: str) -> DataFrame:
    """Prospects by preferred payment type."""
    return _dimension(spark, base, "tipo_pago")


def profile_lead_source(spark: SparkSession, base: str) -> DataFrame:
    """Prospects by acquisition channel."""
    return _dimension(spark, base, "procedencia_cliente")


def profile_crops(spark: SparkSession, base: str) -> DataFrame:
    """Top 8 crop answers of prospects."""
    return _dimension(spark, base, "cultivos")


def profile_payback_months(spark: SparkSession, base: str) -> DataFrame:
    """Top 8 expected payback answers from field visits."""
    return _dimension(spark, base, "roi_meses")


def profile_purchase_intent(spark: SparkSession, base: str) -> DataFrame:
    """Field visits by stated intent to buy."""
    return _dimension(spark, base, "intencion_compra")


def profile_purchase_barriers(spark: SparkSession, base: str) -> DataFrame:
    """Top 8 purchase barriers named in field visits."""
    return _dimension(spark, base, "limitantes_compra")


def profile_product_use(spark: SparkSession, base: str) -> DataFrame:
    """Closed deals by intended drone use."""
    return _dimension(spark, base, "uso_dron")


def profile_sales_segment(spark: SparkSession, base: str) -> DataFrame:
    """Closed deals by direct or subdealer segment."""
    return _dimension(spark, base, "segmento_venta")


def profile_financing(spark: SparkSession, base: str) -> DataFrame:
    """Closed deals by financing type."""
    return _dimension(spark, base, "financiamiento")


def avg_hectares(spark: SparkSession, base: str) -> DataFrame:
    """Mean readable prospect farm area per store, rounded to whole hectares (ties to even)."""
    return _profiles.avg_hectares(read_table(spark, base, CRM_LEADS))


# Raw export files


def detect_file_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Encoding (utf-8, utf-8-sig, latin-1) and line count of every raw export file."""
    return _exports.detect_file_encoding(read_table(spark, base, EXPORT_LINES))


def parse_export_files(spark: SparkSession, base: str) -> DataFrame:
    """Every data record of every raw export file, as a map from header name to cell."""
    return _exports.parse_export_files(read_table(spark, base, EXPORT_LINES))


def validate_export_headers(spark: SparkSession, base: str) -> DataFrame:
    """Per export file, the required columns its header lacks and whether it is valid."""
    return _exports.validate_export_headers(read_table(spark, base, EXPORT_LINES))


def load_results_exports(spark: SparkSession, base: str) -> DataFrame:
    """Append the records of valid results files to a table by export week, under our column names, still as text."""
    out = run_dir(spark, "load_results_exports")
    landed = _exports.land_all(read_table(spark, base, EXPORT_LINES), [_exports.RESULTS])[_exports.RESULTS]
    if not _exports.append_new_files(landed, out):
        return spark.createDataFrame([], landed.schema)
    return _exports.appended_files(spark, out).drop("export_week")


def load_export_tables(spark: SparkSession, base: str) -> DataFrame:
    """Land all kinds of exports as typed tables for the report; valid files and rows landed per kind."""
    return _landing.landing_summary(spark, _landed(spark, base))


def _landed(spark: SparkSession, base: str) -> str:
    out = run_dir(spark, "exports")
    _landing.land_files(read_table(spark, base, EXPORT_LINES), out)
    return out


def land_export_files(spark: SparkSession, base: str) -> DataFrame:
    """Land all export files in typed tables, and tell of each file whether it was loaded and with how many records."""
    ledger = _landing.ledger(spark, _landed(spark, base))
    return ledger.select("file_name", "export", "export_week", "status", "n_records", "n_rejected")


def report_from_exports(spark: SparkSession, base: str) -> DataFrame:
    """Write one report for every export week from the raw export files; all their figures in one table."""
    out = run_dir(spark, "weekly_reports")
    _weekly_reports.write_weekly_reports(spark, _landed(spark, base), out, read_table(spark, base, ALERT_THRESHOLDS))
    return _weekly_reports.report_figures(_weekly_reports.read_reports(spark, out))


def alert_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Since when each alert has been raised over the weekly reports, and whether it still is."""
    reports = _weekly_reports.WeeklyReports(spark, _landed(spark, base), read_table(spark, base, ALERT_THRESHOLDS))
    return _weekly_reports.alert_episodes(reports.alerts(), reports.weeks())


# Cross-table checks and history


def results_vs_deals(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sales reported per store next to distinct deals closed that month."""
    return _reconcile.results_vs_deals(clean_results(spark, base), read_table(spark, base, CLOSED_DEALS))


def orphan_lead_refs(spark: SparkSession, base: str) -> DataFrame:
    """Field visits and closed deals pointing at a lead id absent from the CRM export."""
    return _reconcile.orphan_lead_refs(
        read_table(spark, base, CRM_LEADS), read_table(spark, base, FIELD_VISITS), read_table(spark, base, CLOSED_DEALS)
    )


def store_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Store cells that differ only in case or white space, grouped by normalised key."""
    return _reconcile.store_name_variants(*[read_table(spark, base, t).select("store") for t in REPORT_INPUTS])


def crm_current_records(spark: SparkSession, base: str) -> DataFrame:
    """The newest version of each CRM lead."""
    return _history.current_records(read_table(spark, base, CRM_LEADS))


def funnel_as_of_weeks(spark: SparkSession, base: str) -> DataFrame:
    """Each store's funnel as it stood at every weekly export time, from CRM record versions."""
    return _history.funnel_as_of_weeks(read_table(spark, base, CRM_LEADS))


def conversion_alerts_by_week(spark: SparkSession, base: str) -> DataFrame:
    """Alerts A1, B3 and B5 backfilled for every weekly export time."""
    return _history.conversion_alerts_by_week(funnel_as_of_weeks(spark, base), thresholds(spark, base))


def funnel_stage_durations(spark: SparkSession, base: str) -> DataFrame:
    """How long leads stay in each funnel stage per store, and how long those that end there took."""
    return _durations.funnel_stage_durations(read_table(spark, base, CRM_LEADS), read_table(spark, base, LEAD_STAGE_CHANGES))


def revenue_by_store_month(spark: SparkSession, base: str) -> DataFrame:
    """Closed deals and their summed amounts per store and month, in whatever number format they were typed."""
    return _revenue.revenue_by_store_month(read_table(spark, base, CLOSED_DEALS))


def visits_before_deals(spark: SparkSession, base: str) -> DataFrame:
    """The field visits of the 180 days before each closed deal, by its prospect and by its store."""
    return _visits.visits_before_deals(read_table(spark, base, CLOSED_DEALS), read_table(spark, base, FIELD_VISITS))


def funnel_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """The funnel by store, month and rep with all subtotals."""
    return _funnel.funnel_subtotals(read_table(spark, base, CRM_LEADS))


def export_record_changes(spark: SparkSession, base: str) -> DataFrame:
    """Records that appeared, vanished or changed their number between the weeks of each export."""
    records, headers = _exports.parsed_parts(read_table(spark, base, EXPORT_LINES))
    files = _exports.validate_headers(reliable_checkpoint(headers)).where("is_valid").withColumn("export_week", _exports.export_week())
    parsed = _exports.parse_records(records, headers).join(files.select("file_name", "export_week"), "file_name")
    return _changes.export_record_changes(parsed, files)


# Approximate summaries


def approx_distinct_leads(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct prospects per store (HyperLogLog)."""
    return _sketches.approx_distinct_leads(read_table(spark, base, CRM_LEADS))


def approx_hectares_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated median and 90th percentile farm area per store, with exact counts."""
    return _sketches.approx_hectares_quantiles(read_table(spark, base, CRM_LEADS))


def approx_top_values(spark: SparkSession, base: str) -> DataFrame:
    """Estimated top-8 values of the four cut market dimensions (frequent-items sketch)."""
    return _sketches.approx_top_values(
        {"crm_leads": read_table(spark, base, CRM_LEADS), "field_visits": read_table(spark, base, FIELD_VISITS)}
    )


def approx_active_leads(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct prospects per store in the 4, 13 and 52 weeks up to each week, from stored weekly sketches."""
    table = run_dir(spark, "lead_activity")
    _sketches.add_activity(_sketches.lead_activity(read_table(spark, base, CRM_LEADS), read_table(spark, base, FIELD_VISITS)), table)
    return _sketches.active_leads(spark, table)


# Whole report


def weekly_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the weekly report under the shared folder and return its section row counts."""
    out = run_dir(spark, "weekly_report")
    inputs = _inputs.read_inputs(spark, base)
    run_id = _report.write_weekly_report(spark, inputs, out)
    return spark.read.parquet(f"{out}/runs/{run_id}/{_report.SECTION_COUNTS}")


def run_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows read per input and written per report section and alert level."""
    inputs = _inputs.read_inputs(spark, base)
    t = inputs.thresholds()
    alerts = _report.report_alerts(inputs, t)
    return _report.run_counts(inputs, _report.sections(spark, inputs, t, alerts), alerts)


def report_summary(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard document as independent JSON fragments."""
    inputs = _inputs.read_inputs(spark, base)
    t = inputs.thresholds()
    return _summary.report_summary(spark, _report.report_alerts(inputs, t), _report.market_section(inputs), t)


def threshold_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    """Alert counts per rule when one threshold is scaled up or down."""
    t = thresholds(spark, base)
    trend = _trends.rep_kpi_trend(clean_rep_kpis(spark, base), t)
    return _sensitivity.threshold_sensitivity(store_signals(spark, base), trend, t)


# Streams: each run reads the table as a stream to the end and returns the final result.


def streaming_weekly_new_leads(spark: SparkSession, base: str) -> DataFrame:
    """New leads per store and week, from the CRM table read as a stream to its end."""
    root = run_dir(spark, "streaming_weekly_new_leads")
    stream = _sinks.parquet_stream(spark, table_path(base, CRM_LEADS))
    _streams.run_weekly_new_leads(stream, f"{root}/sink", f"{root}/checkpoint")
    return _streams.weekly_new_leads_result(spark, f"{root}/sink")


def streaming_field_potential(spark: SparkSession, base: str) -> DataFrame:
    """Field potential per store from visits read as a stream, repeated forms counted once."""
    root = run_dir(spark, "streaming_field_potential")
    stream = _sinks.parquet_stream(spark, table_path(base, FIELD_VISITS))
    _streams.run_field_potential(stream, f"{root}/sink", f"{root}/checkpoint")
    return _streams.field_potential_result(spark, f"{root}/sink")


def streaming_store_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Store funnel over each lead's newest version, from CRM rows read as a stream."""
    root = run_dir(spark, "streaming_store_funnel")
    stream = _sinks.parquet_stream(spark, table_path(base, CRM_LEADS))
    _streams.run_store_funnel(stream, f"{root}/sink", f"{root}/checkpoint")
    return _streams.store_funnel_result(spark, f"{root}/sink")


def streaming_export_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Records of valid export files, from the raw lines read as a stream."""
    root = run_dir(spark, "streaming_export_ingest")
    stream = _sinks.parquet_stream(spark, table_path(base, EXPORT_LINES))
    _streams.run_export_ingest(stream, f"{root}/out", f"{root}/checkpoint")
    return _streams.export_ingest_result(spark, f"{root}/out")


# Models


def lead_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Sale probability of each open approved lead, from a model fitted on resolved leads."""
    return _models.lead_scoring(read_table(spark, base, CRM_LEADS), read_table(spark, base, FIELD_VISITS))


def store_sales_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next-month sales forecast per store from its monthly history."""
    return _models.store_sales_forecast(clean_results(spark, base))


# Rep activity and KPI health


def rep_activity_vs_targets(spark: SparkSession, base: str) -> DataFrame:
    """Per rep, store and period: activities summed with their targets and as ratios."""
    return _activity.rep_activity_vs_targets(clean_rep_kpis(spark, base))


def store_kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per store and period: mean KPI and shares of rows under the red and amber levels."""
    return _activity.store_kpi_summary(clean_rep_kpis(spark, base), thresholds(spark, base))


def streaming_lead_activity(spark: SparkSession, base: str) -> DataFrame:
    """Each prospect's spells of activity, from stage changes and field visits read as streams."""
    root = run_dir(spark, "streaming_lead_activity")
    streams = [_sinks.parquet_stream(spark, table_path(base, name)) for name in (LEAD_STAGE_CHANGES, FIELD_VISITS)]
    _streams.run_lead_activity(_streams.lead_events(*streams), root, f"{root}/checkpoint")
    return _streams.lead_activity_result(spark, root)
