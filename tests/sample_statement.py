"""A small invented activity statement with hand-computed results.

Every account, symbol and amount here is made up for the tests. USD rates:
2020-03-02 = 1.25, 2020-03-06 = 1.00, 2020-03-09 = 1.60; Saturday 2020-03-07
lies between the last two and fills to 1.20.
"""

SAMPLE_CSV = """Statement,Header,Field Name,Field Value
Statement,Data,Period,"January 1, 2020 - December 31, 2020"
Trades,Header,Asset Category,Currency,Symbol,Date/Time,Quantity,T. Price,Comm/Fee,Basis,Realized P/L,Code
Trades,Data,Stocks,USD,AAA,"2020-03-02, 10:00:00",10,100,0,1000,0,O
Trades,Data,Stocks,USD,AAA,"2020-03-09, 10:00:00",-10,132,0,-1000,320,C
Trades,SubTotal,Stocks,USD,AAA,,0,,0,0,320,
Trades,Data,Stocks,EUR,BBB,"2020-03-06, 10:00:00",-5,90,0,-500,-50,C
Trades,Header,Asset Category,Currency,Symbol,Date/Time,Quantity,T. Price,Comm/Fee,Basis,Realized P/L,Code
Trades,Data,Equity and Index Options,EUR,SAP 20MAR20 100 P,"2020-03-02, 11:00:00",-1,2,-1,-199,0,O
Trades,Data,Equity and Index Options,EUR,SAP 20MAR20 100 P,"2020-03-09, 11:00:00",1,0,0,199,199,C;Ep
Trades,Data,Equity and Index Options,USD,XYZ 20MAR20 50 C,"2020-03-02, 12:00:00",-1,1.26,-1,-125,0,O
Trades,Data,Equity and Index Options,USD,XYZ 20MAR20 50 C,"2020-03-09, 12:00:00",1,3.19,-1,125,-195,C
Trades,Data,Futures,USD,FUTH0,"2020-03-02, 13:00:00",1,1000,0,1000,0,O
Trades,Data,Futures,USD,FUTH0,"2020-03-06, 13:00:00",-1,960,0,-1000,-40,C
Trades,Data,CFDs,EUR,CCCn,"2020-03-02, 14:00:00",10,10,0,100,0,O
Trades,Data,CFDs,EUR,CCCn,"2020-03-06, 14:00:00",-10,13,0,-100,30,C
Trades,Data,CFDs,EUR,DDDn,"2020-03-02, 15:00:00",10,10,0,100,0,O
Trades,Data,CFDs,EUR,DDDn,"2020-03-06, 15:00:00",-10,9,0,-100,-10,C
Trades,Total,CFDs,EUR,,,,,0,0,20,
Trades,Data,Forex,USD,EUR.USD,"2020-03-06, 16:00:00",100,1,0,,,
Dividends,Header,Currency,Date,Description,Amount
Dividends,Data,USD,2020-03-07,AAA(US0000000001) Cash Dividend USD 6.00 per Share (Ordinary Dividend),60
Dividends,Data,Total,,,60
Dividends,Data,EUR,2020-03-06,BBB (DE0000000002) Cash Dividend,20
Dividends,Data,EUR,2020-03-06,CCCn(123456) Payment in Lieu of Dividend,5
Dividends,Data,Total in EUR,,,75
Withholding Tax,Header,Currency,Date,Description,Amount,Code
Withholding Tax,Data,USD,2020-03-07,AAA(US0000000001) Cash Dividend - US Tax,-9,
Withholding Tax,Data,Total,,,-9,
871(m) Withholding,Header,Currency,Date,Description,Amount
871(m) Withholding,Data,USD,2020-03-02,EEE(US0000000003) Dividend Equivalent,-2.5
Interest,Header,Currency,Date,Description,Amount
Interest,Data,USD,2020-03-02,USD Credit Interest,12.5
Interest,Data,USD,2020-03-09,USD Debit Interest,-8
Interest,Data,EUR,2020-03-06,EUR Credit Interest,3
Interest,Data,Total in EUR,,,8"""

SAMPLE_RATES = [("USD", "2020-03-02", 1.25), ("USD", "2020-03-06", 1.00), ("USD", "2020-03-09", 1.60)]


def sample_lines(spark, statement_id=7, text=SAMPLE_CSV):
    rows = [(statement_id, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "statement_id bigint, line_no bigint, line string")


def sample_rates(spark, rates=SAMPLE_RATES):
    import datetime
    rows = [(c, datetime.date.fromisoformat(d), r) for c, d, r in rates]
    return spark.createDataFrame(rows, "currency string, rate_date date, rate double")
