"""Lookup sheets as CSV. The sheets are made up for the tests."""

from __future__ import annotations

from shelfwise.sources.lookup_csv import load_lookup_files


def test_encodings_tokens_and_first_lines(spark, tmp_path):
    master, stores = tmp_path / "master.csv", tmp_path / "stores.csv"
    master.write_bytes('Pin_Code, State ,District\n 560001 ,N/A,"Gör ""P""\nuri"\n560001,later,later\nNULL,x,y\n'.encode("latin-1"))
    stores.write_bytes('Store_Code , Pincode,State,District\n0006001.0,nan, NA ,\n,1,2,3\nAREA:06002,5,"a,b",é😀\n'.encode("utf-8-sig"))
    rows = {tuple(r) for r in load_lookup_files(spark, str(master), str(stores)).collect()}
    assert rows == {
        ("pincode_master", "560001", " 560001 ", None, 'Gör "P"\nuri'),
        ("store_geo_supplement", "6001", None, " NA ", None),
        ("store_geo_supplement", "6002", "5", "a,b", "é😀"),
    }
