"""Writers: CSV demand reports, serving-table loads, audit rows and landing folders."""
