"""Python functions that run inside tasks travel with the task, so executors need no install."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent("""
    import sys
    sys.path.insert(0, {repo!r})  # the driver alone sees the package
    from biblink.session import build_session
    from biblink.functions.text import nfkc
    from biblink.sources.dump_file import read_dump_file
    spark = build_session("local[2]", shuffle_partitions=2)
    df = spark.createDataFrame([("ﬁle",), ("Ａ",), ("Ａ",)], "t string")
    print(sorted(r.n for r in df.select(nfkc("t").alias("n")).collect()))
    with open("dump.xml", "w") as file:
        file.write("<b><article key='a/1'/><www/></b>")
    print([r.xml for r in read_dump_file(spark, "dump.xml", ("article",)).collect()])
    spark.stop()
""")


def test_task_functions_run_where_the_package_is_not_installed():
    work = tempfile.mkdtemp(prefix="biblink-elsewhere-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=REPO)], cwd=work, env=env,
                         capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-3000:]
    lines = out.stdout.strip().splitlines()
    assert lines[-2] == str(["A", "A", "file"])
    assert lines[-1] == str(["<article key='a/1'/>"])
