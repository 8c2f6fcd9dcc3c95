"""Jobs that ask for some indicator columns get the table's values, at the cost of those alone."""

import pytest

import bars_fixtures as BF
from tickframe.operators import indicators as I
from tickframe.operators import series as S

NO_AVERAGE = [("i", "pc", "ph", "pl"), ("change", "gain", "loss"), ("sma20", "sd20"), ("TR",), ("pdm", "ndm"),
              ("BBandUp", "BBandDown", "BBandBasis")]
ONE_PASS = [("EMA12", "EMA26"), ("avg_gain", "avg_loss"), ("RSI",), ("RSIOVERLINE",), ("ATR",),
            ("TR14", "PDMI14", "NDMI14"), ("PDI14", "NDI14"), ("DI14Diff", "DI14Sum", "DX"), ("EMA12", "BBandUp", "TR")]
TWO_PASSES = [("MACD", "Sig9", "Diff"), ("Diff",), ("ADX",)]


@pytest.fixture(scope="module")
def bars(spark):
    return BF.bars_df(spark, BF.zigzag(150) + BF.rising(40)).cache()


@pytest.fixture(scope="module")
def table(bars):
    return {(r.sym, r.s): r for r in I.compute(bars, keep_state=True, block_cap=64).collect()}


@pytest.mark.parametrize("columns, writes", [(c, n) for n, group in enumerate([NO_AVERAGE, ONE_PASS, TWO_PASSES]) for c in group])
def test_chosen_columns(bars, table, monkeypatch, columns, writes):
    written, write = [], S.cut_bucketed
    monkeypatch.setattr(S, "cut_bucketed", lambda df, keys: written.append(df.columns) or write(df, keys))
    rows = I.compute(bars, block_cap=64, columns=("sym", "s", *columns)).collect()
    assert len(written) == writes
    assert len(rows) == len(table) == 190
    for r in rows:
        assert [r[c] for c in columns] == pytest.approx([table[r.sym, r.s][c] for c in columns], nan_ok=False)


def test_no_table_stays_in_the_catalogue(spark, bars):
    I.compute(bars).collect()
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("tickframe_rows_")]


def test_flat_series_that_ends_in_half_a_thousandth_stays_flat(spark):
    rows = [r | dict.fromkeys("ohlc", 0.0125) for r in BF.flat(200)]
    got = I.compute(BF.bars_df(spark, rows), columns=("EMA12", "EMA26", "MACD", "Sig9")).distinct().collect()
    assert [tuple(r) for r in got] == [(0.012, 0.012, 0.0, 0.0)]
