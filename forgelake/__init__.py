"""A Spark lakehouse for the webhooks, audit logs, assistant reports and licences of a code platform."""

__version__ = "0.1.0"
