"""Reference SQL (DuckDB dialect) that states what the jobs return.

The tables are read as views under their names.  Timestamps are returned
as UTC wall-clock values.  Recursive indicators are written as row-by-row
recursive CTEs, independent of the windowed Spark implementation; the
tests compare each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

TABLE_27 = ("s, o, h, l, c, sym, EMA12, EMA26, MACD, Sig9, Diff, RSI, BBandUp, BBandDown, "
            "BBandBasis, TR, ATR, RSIOVERLINE, TR14, PDMI14, NDMI14, PDI14, NDI14, DI14Diff, "
            "DI14Sum, DX, ADX")


TABLE_23 = ("s, o, h, l, c, sym, EMA12, EMA26, MACD, Sig9, Diff, RSI, BBandUp, BBandDown, "
            "BBandBasis, ATR, RSIOVERLINE, PDI14, NDI14, DI14Diff, DI14Sum, DX, ADX")


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def indicators_over(bars_sql: str, causal_adx: bool = False) -> str:
    """Indicator rows over the bars that ``bars_sql`` selects."""
    body = load("indicators_over_bars")
    if causal_adx:
        # The causal ADX seed averages DX over bars 14..27 and needs no bar 28.
        body = (body.replace("ROWS BETWEEN 13 PRECEDING AND 1 FOLLOWING",
                             "ROWS BETWEEN 13 PRECEDING AND CURRENT ROW")
                .replace("CASE WHEN ahead = 2 THEN adx_seed END", "adx_seed"))
    return f"WITH RECURSIVE bars_input AS ({bars_sql}),\n{body}"


def clean_indicators(causal_adx: bool = False) -> str:
    clean = load("clean_bars")
    return indicators_over(f"SELECT s, o, h, l, c, sym FROM ({clean}) cb", causal_adx)


def project(sql: str, columns: str, where: str = "") -> str:
    return f"SELECT {columns} FROM ({sql}) q {where}"


def crossings(rows_sql: str) -> str:
    """Signal crossings among the indicator rows that ``rows_sql`` selects."""
    return load("signal_crossings").replace("{table}", rows_sql)


RESTARTED = ("EMA12", "EMA26", "MACD", "Sig9", "Diff", "RSI", "RSIOVERLINE", "ATR")


def lookback() -> str:
    """Indicator rows of the accepted series, with the averages of every batch
    after warm-up recomputed over that batch's short window only."""
    accepted = load("accepted_bars")
    full = indicators_over(f"SELECT s, o, h, l, c, sym FROM ({accepted}) ab")
    windows = load("lookback_windows").replace("{accepted}", accepted)
    restarted = indicators_over(windows)
    cols = []
    for c in TABLE_27.split(", "):
        if c in RESTARTED:
            cols.append(f"CASE WHEN r.sym IS NOT NULL THEN r.{c} ELSE f.{c} END AS {c}")
        else:
            cols.append(f"f.{c}")
    return (f"SELECT {', '.join(cols)} FROM ({full}) f "
            f"JOIN ({accepted}) x ON x.sym = f.sym AND x.s = f.s "
            f"LEFT JOIN ({restarted}) r ON r.sym = f.sym || '|' || CAST(x.batch_id AS VARCHAR) "
            f"AND r.s = f.s "
            f"WHERE f.sym IN (SELECT sym FROM ({accepted}) y GROUP BY sym HAVING count(*) >= 29)")


def oracles(symbol: str = "QZX", date: str = "2024-03-05", list_id: int = 1,
            window: tuple[str, str] = ("2024-03-11 00:00:00", "2024-03-16 00:00:00"),
            cutoff: str = "2024-03-18 00:00:00") -> dict[str, str]:
    """Reference SQL per job, for the jobs' default parameters."""
    table = clean_indicators()
    full = project(table, TABLE_27)
    summary = load("daily_summary")
    daily = load("daily_open_close")
    decoded = load("decoded_events")
    checked = load("checked_events").replace("{decoded}", decoded)
    feed_series = load("feed_series").replace("{checked}", checked)
    accepted_feed = project(checked, "s, o, h, l, c, sym, conn_id, seq, received_at",
                            "WHERE reject_reason IS NULL")
    out = {
        "clean_bars": load("clean_bars"),
        "indicator_table": full,
        "indicator_table_compact": project(table, TABLE_23),
        "indicator_csv_export": full,
        "indicator_table_database": full,
        "indicator_backfill_by_range": full,
        "resume_indicators": project(table, TABLE_27, f"WHERE s >= TIMESTAMP '{cutoff}'"),
        "indicator_window_query": project(
            table, TABLE_27, f"WHERE sym = '{symbol}' AND s >= TIMESTAMP '{window[0]}' "
                             f"AND s < TIMESTAMP '{window[1]}'"),
        "previous_bar": project(table, "sym, s, i, pc, ph, pl"),
        "gain_loss": project(table, "sym, s, change, gain, loss"),
        "ema": project(table, "sym, s, EMA12, EMA26"),
        "ewm_adjusted": project(table, "sym, s, avg_gain, avg_loss"),
        "rolling_stats": project(table, "sym, s, sma20, sd20"),
        "macd": project(table, "sym, s, MACD, Sig9, Diff"),
        "rsi": project(table, "sym, s, RSI"),
        "rsi_zone": project(table, "sym, s, CAST(RSIOVERLINE AS INTEGER) AS RSIOVERLINE"),
        "bollinger_bands": project(table, "sym, s, BBandUp, BBandDown, BBandBasis"),
        "true_range": project(table, "sym, s, TR"),
        "atr": project(table, "sym, s, ATR"),
        "directional_movement": project(table, "sym, s, pdm, ndm"),
        "wilder_sums": project(table, "sym, s, TR14, PDMI14, NDMI14"),
        "directional_index": project(table, "sym, s, PDI14, NDI14"),
        "dx": project(table, "sym, s, DI14Diff, DI14Sum, DX"),
        "adx": project(table, "sym, s, ADX"),
        "adx_causal": project(clean_indicators(causal_adx=True), "sym, s, ADX"),
        "latest_signals": project(
            table, "sym, s, c, MACD, Sig9, Diff, RSI, RSIOVERLINE, PDI14, NDI14, ADX",
            "QUALIFY row_number() OVER (PARTITION BY sym ORDER BY s DESC) = 1"),
        "daily_reset_indicators": project(indicators_over(
            f"SELECT s, o, h, l, c, sym || '|' || CAST(CAST(s AS DATE) AS VARCHAR) AS sym "
            f"FROM ({load('clean_bars')}) cb"),
            TABLE_27.replace(", sym,", ", split_part(sym, '|', 1) AS sym,")
            + ", CAST(s AS DATE) AS day"),
        "daily_open_close": daily,
        "bar_rollup": load("bar_rollup"),
        "ohlc_bars": load("trade_minute_bars"),
        "trade_bar_indicators": project(indicators_over(
            f"SELECT s, o, h, l, c, sym FROM ({load('trade_minute_bars')}) tb"), TABLE_27),
        "event_hourly_bars": load("event_hourly_bars"),
        "event_bar_indicators": project(indicators_over(load("event_hourly_bars")), TABLE_27),
        "event_hourly_bollinger": project(indicators_over(load("event_hourly_bars")),
                                          "s, sym, c, BBandUp, BBandDown, BBandBasis"),
        "event_user_indicators": project(indicators_over(load("event_user_bars")), TABLE_27),
        "latest_per_symbol": project(
            load("clean_bars"), "s, o, h, l, c, sym, CAST(row_number() OVER "
                                "(PARTITION BY sym ORDER BY s DESC) AS INTEGER) AS rank",
            "QUALIFY rank <= 29"),
        "latest_raw_overall": load("latest_raw_overall"),
        "late_bars": load("late_bars"),
        "raw_table_compaction": load("clean_bars"),
        "active_watchlist": load("active_watchlist"),
        "select_symbols": (
            "SELECT timezone('UTC', s) AS s, o, h, l, c, sym, batch_id, "
            "timezone('UTC', landed_at) AS landed_at FROM raw_bars WHERE sym IN (SELECT sym "
            f"FROM watchlist WHERE removed_at IS NULL AND list_id = {int(list_id)})"),
        "warmup_status": (
            "WITH w AS (SELECT DISTINCT sym FROM watchlist WHERE removed_at IS NULL AND "
            f"list_id = {int(list_id)}), b AS (SELECT sym, s, row_number() OVER (PARTITION BY "
            f"sym ORDER BY s) AS rn FROM ({load('clean_bars')}) cb), "
            "c AS (SELECT w.sym, CAST(count(b.s) AS BIGINT) AS n_bars, "
            "max(CASE WHEN b.rn = 29 THEN b.s END) AS ready_s FROM w LEFT JOIN b "
            "ON b.sym = w.sym GROUP BY w.sym) "
            "SELECT sym, n_bars, n_bars >= 29 AS ready, ready_s, "
            "bool_and(n_bars >= 29) OVER () AS all_ready FROM c"),
        "daily_summary_ingest": summary,
        "daily_open_close_lookup": project(
            summary, "sym, date, open, close",
            f"WHERE sym = '{symbol.strip().upper()}' AND date = DATE '{date}'"),
        "daily_close_reconcile": (
            f"SELECT coalesce(b.sym, v.sym) AS sym, coalesce(b.date, v.date) AS date, "
            "b.open AS bar_open, b.close AS bar_close, v.open AS service_open, "
            "v.close AS service_close, v.open - b.open AS open_diff, "
            "v.close - b.close AS close_diff, CASE WHEN b.sym IS NOT NULL AND v.sym IS NOT NULL "
            "THEN 'both' WHEN b.sym IS NOT NULL THEN 'bars_only' ELSE 'service_only' END AS side "
            f"FROM ({daily}) b FULL OUTER JOIN ({summary}) v ON b.sym = v.sym AND b.date = v.date"),
        "trade_quality_report": load("trade_quality"),
        "stream_daily_open_close": daily,
        "stream_ohlc_bars": load("counted_minute_bars"),
        "stream_trade_indicators": project(indicators_over(
            f"SELECT s, o, h, l, c, sym FROM ({load('counted_minute_bars')}) tb"), TABLE_27,
            "WHERE sym IN (SELECT sym FROM ({}) x GROUP BY sym HAVING count(*) >= 29)".format(
                load("counted_minute_bars"))),
        "stream_indicators": project(indicators_over(
            f"SELECT s, o, h, l, c, sym FROM ({load('accepted_bars')}) ab"), TABLE_27,
            "WHERE sym IN (SELECT sym FROM ({}) x GROUP BY sym HAVING count(*) >= 29)".format(
                load("accepted_bars"))),
        "stream_warmup": load("warmup_release"),
        "stream_late_bars": load("stream_flags"),
        "indicator_state": load("indicator_state").replace("{table}", table),
        "lookback_indicators": lookback(),
        "decode_frames": decoded,
        "drop_control_frames": project(decoded, "*", "WHERE NOT (sym IS NULL AND s IS NULL)"),
        "reject_bad_bars": project(checked, "conn_id, seq, pos, s, o, h, l, c, sym, reject_reason"),
        "frames_backfill": accepted_feed,
        "feed_ingest": accepted_feed,
        "feed_quality_report": load("feed_quality").replace("{decoded}", decoded),
        "live_feed_indicators": project(indicators_over(feed_series), TABLE_27,
                                        "WHERE sym IN (SELECT sym FROM ({}) x GROUP BY sym "
                                        "HAVING count(*) >= 29)".format(feed_series)),
        "append_bars": (
            "SELECT timezone('UTC', s) AS s, o, h, l, c, sym, batch_id, "
            "timezone('UTC', landed_at) AS landed_at, CAST(NULL AS BIGINT) AS conn_id, "
            "CAST(NULL AS BIGINT) AS seq, CAST(NULL AS TIMESTAMP) AS received_at FROM raw_bars "
            "UNION ALL SELECT s, o, h, l, c, sym, CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMP), "
            f"conn_id, seq, received_at FROM ({accepted_feed}) f"),
        "symbol_coverage": load("symbol_coverage"),
        "trades_with_indicators": load("trades_with_indicators").replace("{table}", full),
        "signal_crossings": crossings(full),
        "macd_backtest": load("macd_round_trips").replace("{crossings}", crossings(full)).replace("{bars}", load("clean_bars")),
        "restore_missed_bars": load("completed_bars").replace("{feed}", load("clean_bars")).replace(
            "{traded}", load("trade_minute_bars").replace("60000000", "1000000")),
    }
    out["signal_alerts"] = load("watched_crossings").replace("{crossings}", crossings(out["stream_indicators"]))
    return out
