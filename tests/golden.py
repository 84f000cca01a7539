"""A tiny bank, made up for the tests, as semicolon-delimited extracts.

Each table exercises an edge: an unknown district measure ('?'), the weekly statement
code, a year-2000 date, female birth numbers, a blank standing-order purpose, a
same-day card and ledger row, a fraction that rounds away from zero and a negative
balance that rounds to zero.
"""

HEADERS = {
    "district": "district_id;A2;A3;A4;A5;A6;A7;A8;A9;A10;A11;A12;A13;A14;A15;A16",
    "account": "account_id;district_id;frequency;date",
    "client": "client_id;birth_number;district_id",
    "disp": "disp_id;client_id;account_id;type",
    "card": "card_id;disp_id;type;issued",
    "order": "order_id;account_id;bank_to;account_to;amount;k_symbol",
    "loan": "loan_id;account_id;date;amount;duration;payments;status",
    "trans": "trans_id;account_id;date;type;operation;amount;balance;k_symbol;bank;account",
}

ROWS = {
    "district": [
        '1;"Alpha";"North";100000;1;2;3;4;5;60.0;10000;2.00;3.00;120;500;600',
        '2;"Beta";"South";50000;1;2;3;4;5;40.5;8000;?;4.50;95;?;300',
        '3;"Gamma";"South";20000;1;2;3;4;5;30.0;9000;1.10;1.25;101;100;110',
    ],
    "account": [
        '10;1;"POPLATEK MESICNE";950101',
        '20;2;"POPLATEK TYDNE";960229',
        '30;1;"OTHER";940615',
        '40;1;"POPLATEK MESICNE";000101',
    ],
    "client": [
        '1;"706213";1',
        '2;"450204";1',
        '3;"795101";2',
        '4;"300930";3',
        '5;"600505";1',
    ],
    "disp": [
        '1;1;10;"OWNER"',
        '2;2;10;"DISPONENT"',
        '3;3;20;"OWNER"',
        '4;4;30;"OWNER"',
        '5;5;40;"OWNER"',
    ],
    "card": [
        '1;1;"classic";950601 00:00:00',
        '2;2;"gold";951201 00:00:00',
        '3;3;"junior";970301 00:00:00',
    ],
    "order": [
        '1;10;"AB";"00123";250.00;"SIPO"',
        '2;20;"CD";"456";2000.00;"UVER"',
        '3;30;"EF";"789";10.50;" "',
        '4;30;"EF";"789";75.00;"POJISTNE"',
        '5;40;"GH";"12";300.00;"LEASING"',
        '6;40;"GH";"12";1.00;"X"',
    ],
    "loan": [
        '100;10;960101;24000;24;1000.00;"A"',
        '200;20;970301;24000;12;2000.00;"D"',
        '300;30;950615;18000;36;500.00;"C"',
        '400;40;000101;90000;60;1500.00;"B"',
    ],
    "trans": [
        '1;10;950101;"PRIJEM";"VKLAD";1000.00;1000.00;"";"";""',
        '2;10;950215;"PRIJEM";"PREVOD Z UCTU";2000.00;3000.00;"DUCHOD";"AB";"00123"',
        '3;10;950220;"VYDAJ";"VYBER";500.50;2499.50;"SLUZBY";"";""',
        '4;10;950228;"VYDAJ";"VYBER KARTOU";499.50;2000.00;"";"";""',
        '5;10;960101;"PRIJEM";"VKLAD";9000.00;11000.00;"";"";""',
        '6;20;960229;"PRIJEM";"VKLAD";300.00;300.00;"";"";""',
        '7;20;960310;"VYDAJ";"PREVOD NA UCET";700.00;-400.00;"SIPO";"CD";"456"',
        '8;20;960331;"VYBER";"VYBER";20.00;-420.00;"SANKC. UROK";"";""',
        '9;30;940615;"PRIJEM";"";0.40;-0.40;"UROK";"";""',
    ],
}


def write_extracts(folder: str, line_end: str = "\n") -> dict:
    """Write one ``<table>.asc`` per table into ``folder``; return table -> path."""
    import os

    paths = {}
    for table, rows in ROWS.items():
        path = os.path.join(folder, f"{table}.asc")
        with open(path, "w", newline="") as f:
            f.write(line_end.join([HEADERS[table], *rows]) + line_end)
        paths[table] = path
    return paths
