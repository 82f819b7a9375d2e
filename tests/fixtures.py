"""Small hand-written capture files used by several tests (made up for the tests)."""

FILE_A = "nfcapd.201406061230.txt"
FILE_B = "nfcapd.201406061235.txt"

LINES_A = [
    "Date flow start          Duration Proto  Src IP Addr:Port      Dst IP Addr:Port  Packets   Bytes Flows",
    "2014-06-06 12:30:01.000     0.000 TCP   202.113.1.1:4001 ->  198.51.100.7:80           1      99     1",
    "2014-06-06 12:30:02.000     1.000 TCP   202.113.1.1:4002 ->  198.51.100.7:80           2     100     1",
    "2014-06-06 12:30:03.000     1.001 TCP   202.113.1.1:4003 ->  198.51.100.7:80           3     500     1",
    "2014-06-06 12:30:04.000     0.499 TCP   202.113.1.1:4004 ->  198.51.100.7:80           4     999     1",
    "2014-06-06 12:30:05.000     2.500 TCP  198.51.100.7:80   ->   202.113.1.1:4003         5    1000     1",
    "2014-06-06 12:30:59.500     0.500 UDP   202.113.1.1:53   ->     59.67.2.2:53           6   1.5 M     1",
    "2014-06-06 12:30:10.000     0.250 ICMP    59.67.2.2:0    ->     59.67.2.2:8.0          1     499     1",
    "2014-06-06 12:30:20.000     0.000 TCP    159.67.3.3:22   ->   203.0.113.9:5000     1.2 M   2.0 G     1",
    "2014-06-06 12:30:30.000     0.000 TCP   203.0.113.9:1    ->  198.51.100.7:2            1      40     1",
    "Summary: total flows: 9",
]

LINES_B = [
    "2014-06-06 12:31:10.000     3.000 UDP   202.113.1.1:53   ->     59.67.2.2:53           2     200     7",
]

EXPECTED_A_INNER = {
    "159.67.3.3,2014-06-06-12:30,1228,2097152,0,0,2097152,2097152,2097152,0.0,0,0,0,0.0,0.0,0.0,0,1,0.0,0.0,0,0,0,0,0,0,0,0,1,0,34952,0,1,0",
    "202.113.1.1,2014-06-06-12:30,10,1698,5,1000,99,999,424,369.7972417420119,1000,1000,1000,0.0,2.5,0.625,1,3,2.5,2.5,1,0,1,0,1,0,2,0,0,1,28,16,4,1",
    "202.113.1.1,2014-06-06-12:31,6,1536,0,0,1536,1536,1536,0.0,0,0,0,0.0,0.5,0.5,0,1,0.0,0.0,0,0,0,0,0,0,0,0,1,0,25,0,1,0",
    "59.67.2.2,2014-06-06-12:30,2,998,0,0,499,499,499,0.0,0,0,0,0.0,0.5,0.25,0,2,0.0,0.0,0,0,0,0,2,0,0,0,0,0,16,0,2,0",
    "59.67.2.2,2014-06-06-12:31,0,0,6,1536,0,0,0,0.0,1536,1536,1536,0.0,0.0,0.0,0,0,0.5,0.5,0,1,0,0,0,0,0,0,0,1,0,25,0,1",
}
EXPECTED_A_OUTER = {
    "198.51.100.7,2014-06-06-12:30,5,1000,10,1698,1000,1000,1000,0.0,99,999,424,369.7972417420119,2.5,2.5,1,0,2.5,0.625,1,3,0,1,0,1,0,2,1,0,16,28,1,4",
    "203.0.113.9,2014-06-06-12:30,0,0,1228,2097152,0,0,0,0.0,2097152,2097152,2097152,0.0,0.0,0.0,0,0,0.0,0.0,0,1,0,0,0,0,0,0,0,1,0,34952,0,1",
}
EXPECTED_B_INNER = {
    "202.113.1.1,2014-06-06-12:31,2,200,0,0,200,200,200,0.0,0,0,0,0.0,3.0,3.0,1,0,0.0,0.0,0,0,0,0,1,0,0,0,0,0,3,0,1,0",
    "59.67.2.2,2014-06-06-12:31,0,0,2,200,0,0,0,0.0,200,200,200,0.0,0.0,0.0,0,0,3.0,3.0,1,0,0,0,0,1,0,0,0,0,0,3,0,1",
}


def lines_df(spark, files: dict[str, list[str]]):
    rows = [(name, v) for name, lines in files.items() for v in lines]
    return spark.createDataFrame(rows, "source_file string, value string")


def golden_lines(spark):
    return lines_df(spark, {FILE_A: LINES_A, FILE_B: LINES_B})
