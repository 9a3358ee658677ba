"""Table definitions for a classic star schema of customers, orders and line items.

Tables are declared without constraints; each job adds those that it enforces or checks.
"""

from tablewright.model import Table

REGION = Table("region", {"r_regionkey": "int", "r_name": "string"})

NATION = Table(
    "nation", {"n_nationkey": "int", "n_name": "string", "n_regionkey": "int"}
)

CUSTOMER = Table(
    "customer",
    {
        "c_custkey": "bigint",
        "c_name": "string",
        "c_nationkey": "int",
        "c_acctbal": "double",
        "c_mktsegment": "string",
    },
)

SUPPLIER = Table(
    "supplier",
    {
        "s_suppkey": "bigint",
        "s_name": "string",
        "s_nationkey": "int",
        "s_acctbal": "double",
    },
)

PART = Table(
    "part",
    {
        "p_partkey": "bigint",
        "p_name": "string",
        "p_brand": "string",
        "p_type": "string",
        "p_size": "int",
        "p_retailprice": "double",
    },
)

ORDERS = Table(
    "orders",
    {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_totalprice": "double",
        "o_orderdate": "timestamp_ntz",
        "o_orderpriority": "string",
    },
)

LINEITEM = Table(
    "lineitem",
    {
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_linenumber": "int",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_discount": "double",
        "l_tax": "double",
        "l_returnflag": "string",
        "l_linestatus": "string",
        "l_shipdate": "timestamp_ntz",
    },
)
