"""Runnable jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write output also take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
`sql/` contains equivalent DuckDB queries for many of the jobs, used to verify their results independently.
"""

import re
from importlib.resources import files


def duckdb_statements() -> dict[str, str]:
    """Return the DuckDB statement for each job that has one, keyed by job name.

    A statement may reference any other `.sql` file by name; these dependencies are prepended as CTEs.
    """
    sql_dir = files(__name__) / "sql"
    job_paths = {
        path.name.removesuffix(".sql"): path
        for path in sql_dir.iterdir()
        if path.is_file()
    }
    shared_paths = {
        path.name.removesuffix(".sql"): path for path in (sql_dir / "shared").iterdir()
    }
    queries = {
        name: path.read_text(encoding="utf-8")
        for name, path in (job_paths | shared_paths).items()
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for dep in re.findall(r"(?:FROM|JOIN) (\w+)", queries[name])
            if dep in queries
        ]
        return list(
            dict.fromkeys(
                table
                for dep in direct_deps
                for table in (*resolve_dependencies(dep), dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{table} AS (\n{queries[table]})"
            for table in (*resolve_dependencies(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(job_paths)}
