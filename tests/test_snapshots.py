"""Snapshot files with differing headers, and external lists written as one."""
from pricelens.sources.snapshots import read_snapshots


def test_files_with_differing_headers(spark, tmp_path):
    # Made-up files: quotes, commas, line breaks, spaces, a repeated record, an extra column, another order.
    odd = ' 15,6" "Pro"\r\nnegro '
    quoted = odd.replace('"', '""')
    (tmp_path / "b").mkdir()
    files = {
        "b/a_1.csv": f'nombre,precio_actual,fecha\r\n"{quoted}",nan,N/A\r\n"{quoted}",nan,N/A\r\n,"",x\r\n',
        "Z_2.csv": "﻿fecha,nombre,es_simulado,otra\nayer,Portátil ñ,True,1\n",
        "c_3.csv": "nombre,enlace\n",
        "notes.txt": "nombre\nno\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    rows = read_snapshots(spark, str(tmp_path)).orderBy("row_id").collect()
    assert [(r.file_name, r.pos, r.nombre, r.precio_actual, r.fecha, r.enlace, r.es_simulado) for r in rows] == [
        ("Z_2.csv", 1, "Portátil ñ", None, "ayer", None, True),
        ("a_1.csv", 1, odd, "nan", "N/A", None, False),
        ("a_1.csv", 2, odd, "nan", "N/A", None, False),
        ("a_1.csv", 3, None, None, "x", None, False),
    ]
    assert len({r.row_id for r in rows}) == 4
