"""Connection settings for S3-compatible object stores.

Endpoint, keys, path-style access and TLS always come from the caller; the
library holds no credentials. The settings are Hadoop ``fs.s3a.*`` keys: pass
them as reader and writer options (Spark's file sources hand data-source
options to the Hadoop configuration of that scan or write) or, prefixed with
``spark.hadoop.``, to the session builder. The S3A filesystem classes come
with the deployment.
"""

from __future__ import annotations

import argparse
import os
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ObjectStore:
    """Where an S3-compatible store is and how to reach it."""

    endpoint: str
    access_key: str
    secret_key: str
    path_style_access: bool = True
    ssl_enabled: bool = True

    def options(self) -> dict[str, str]:
        """``fs.s3a.*`` settings for one read or write."""
        return {
            "fs.s3a.endpoint": self.endpoint,
            "fs.s3a.access.key": self.access_key,
            "fs.s3a.secret.key": self.secret_key,
            "fs.s3a.path.style.access": str(self.path_style_access).lower(),
            "fs.s3a.connection.ssl.enabled": str(self.ssl_enabled).lower(),
            "fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
            "fs.s3a.aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
        }

    def session_settings(self) -> dict[str, str]:
        """The same settings for ``SparkSession.builder.config``."""
        return {f"spark.hadoop.{k}": v for k, v in self.options().items()}


def store_options(store: ObjectStore | None) -> dict[str, str]:
    """Reader and writer options for ``store``; none for local or HDFS paths."""
    return store.options() if store is not None else {}


def add_store_arguments(parser: argparse.ArgumentParser) -> None:
    """Command-line arguments for the object store that a job reads and writes."""
    parser.add_argument("--endpoint", default=os.environ.get("S3_ENDPOINT"))
    parser.add_argument("--access-key", default=os.environ.get("S3_ACCESS_KEY"))
    parser.add_argument("--secret-key", default=os.environ.get("S3_SECRET_KEY"))
    parser.add_argument("--no-path-style", action="store_true")
    parser.add_argument("--no-ssl", action="store_true")


def session_for(name: str, args: argparse.Namespace) -> SparkSession:
    """A session whose reads and writes all use the store given by the arguments, if any."""
    builder = SparkSession.builder.appName(name)
    if args.endpoint:
        store = ObjectStore(args.endpoint, args.access_key, args.secret_key, not args.no_path_style, not args.no_ssl)
        for setting, value in store.session_settings().items():
            builder = builder.config(setting, value)
    return builder.getOrCreate()
