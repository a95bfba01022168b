"""A synthetic statement with hand-calculated expected report values."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import make_df

STATEMENT = """\
Statement,Header,Field Name,Field Value
Statement,Data,Period,"January 1, 2020 - December 31, 2020"
Trades,Header,Asset Category,Currency,Symbol,Date/Time,Quantity,T. Price,Comm/Fee,Basis,Realized P/L,Code
Trades,Data,Stocks,EUR,AAA,"2020-01-02, 10:00:00",10,100,-1,1001,0,O
Trades,Data,Stocks,EUR,AAA,"2020-01-03, 10:00:00",-10,130,-1,-1001,298,C
Trades,SubTotal,Stocks,EUR,AAA,,0,,-2,0,298,
Trades,Data,Stocks,USD,BBB,"2020-01-02, 11:00:00",10,50,0,500,0,O
Trades,Data,Stocks,USD,BBB,"2020-01-07, 11:00:00",-10,38,0,-500,-120,C
Trades,Total,Stocks,USD,,,,,0,0,-120,
Trades,Header,Asset Category,Currency,Symbol,Date/Time,Quantity,T. Price,Comm/Fee,Basis,Realized P/L,Code
Trades,Data,Equity Options,EUR,SAP P100,"2020-01-02, 12:00:00",-1,2,-2,-198,0,O
Trades,Data,Equity Options,EUR,SAP P100,"2020-01-07, 12:00:00",1,0,0,198,198,C;Ep
Trades,Data,Equity Options,USD,BBB C60,"2020-01-02, 13:00:00",-1,1,0,-100,0,O
Trades,Data,Equity Options,USD,BBB C60,"2020-01-03, 13:00:00",1,1.5,0,100,-50,C
Trades,Data,Equity Options,USD,CCC P20,"2020-01-03, 14:00:00",-1,3,0,-300,0,O
Trades,Data,Equity Options,USD,CCC P20,"2020-01-07, 14:00:00",1,1,0,300,200,C
Trades,Data,Futures,USD,FUT1,"2020-01-02, 15:00:00",1,1000,0,1000,0,O
Trades,Data,Futures,USD,FUT1,"2020-01-03, 15:00:00",-1,960,0,-1000,-40,C
Trades,Data,Futures,EUR,FUT2,"2020-01-02, 15:30:00",1,500,0,500,0,O
Trades,Data,Futures,EUR,FUT2,"2020-01-03, 15:30:00",-1,525,0,-500,25,C
Trades,Data,CFDs,EUR,DDDn,"2020-01-02, 16:00:00",10,10,0,100,0,O
Trades,Data,CFDs,EUR,DDDn,"2020-01-03, 16:00:00",-10,13,0,-100,30,C
Trades,Data,CFDs,EUR,EEEn,"2020-01-02, 16:30:00",10,10,0,100,0,O
Trades,Data,CFDs,EUR,EEEn,"2020-01-03, 16:30:00",-10,9,0,-100,-10,C
Trades,Data,CFDs,USD,FFFn,"2020-01-07, 16:45:00",2,7,0,14,0,O
Trades,Data,Forex,USD,EUR.USD,"2020-01-02, 17:00:00",100,1.25,-2,,,
Dividends,Header,Currency,Date,Description,Amount
Dividends,Data,EUR,2020-01-03,AAA(DE0000000001) Cash Dividend,20
Dividends,Data,USD,2020-01-04,BBB (US0000000002) Cash Dividend (Ordinary),50
Dividends,Data,USD,2020-01-07,DDDn(12345) Payment in Lieu,16
Dividends,Data,Total,,,86
Withholding Tax,Header,Currency,Date,Description,Amount,Code
Withholding Tax,Data,USD,2020-01-04,BBB(US0000000002) Tax,-7.5,
Withholding Tax,Data,Total,,,-7.5,
871(m) Withholding,Header,Currency,Date,Description,Amount
871(m) Withholding,Data,USD,2020-01-07,GGG(US0000000003) Tax,-4
Interest,Header,Currency,Date,Description,Amount
Interest,Data,EUR,2020-01-03,Debit interest,-3
Interest,Data,USD,2020-01-05,Credit interest,15
Interest,Data,USD,2020-01-06,Debit interest,-7
Interest,Data,Total in EUR,,,3
"""

# Gap filling yields 1.25 on January 4 and 1.50 on January 5.
USD_QUOTES = {
    date(2020, 1, 2): 1.25,
    date(2020, 1, 3): 1.0,
    date(2020, 1, 6): 1.75,
    date(2020, 1, 7): 2.0,
}

EXPECTED_FORM = {
    "Line 18": 208,
    "Line 19": 426,
    "Line 20": 298,
    "Line 22": -110,
    "Line 23": -60,
}
EXPECTED_FORM_WITH_CFD = EXPECTED_FORM | {"Line 19": 464, "Line 22": -120}


def quotes(spark: SparkSession) -> DataFrame:
    """Return the FX rates for the example statement."""
    rows = [("USD", rate_date, rate) for rate_date, rate in USD_QUOTES.items()]
    return make_df(spark, "currency string, rate_date date, rate double", rows)


def make_lines_df(spark: SparkSession, texts: Mapping[int, str]) -> DataFrame:
    """Split ``texts``, keyed by statement ID, into a DataFrame with one row per line."""
    rows = [
        (statement_id, line_no, line)
        for statement_id, text in texts.items()
        for line_no, line in enumerate(text.split("\n"), 1)
    ]
    return make_df(spark, "statement_id bigint, line_no bigint, line_text string", rows)
