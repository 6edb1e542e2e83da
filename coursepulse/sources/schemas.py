"""Declared schemas of the course data set.

Columns bind by name. A declared column that is missing is an error; columns the
schema does not know are kept after the declared ones.
"""

from __future__ import annotations

from pyspark.sql import types as T

CONCEPT_FLAGS = [
    "if_else",
    "nested_if",
    "while_loop",
    "for_loop",
    "nested_for",
    "math_arith",
    "math_mod",
    "logic_and_not_or",
    "logic_compare_num",
    "logic_boolean",
    "string_format",
    "string_concat",
    "string_index",
    "string_len",
    "string_equal",
    "char_equal",
    "array_index",
    "def_function",
]

SCHEMAS: dict[str, T.StructType] = {
    "event_log": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("subject_id", T.StringType()),
            T.StructField("assignment_id", T.LongType()),
            T.StructField("problem_id", T.LongType()),
            T.StructField("code_state_id", T.StringType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("server_timestamp", T.StringType()),
            T.StructField("server_timezone", T.StringType()),
            T.StructField("compile_result", T.StringType()),
        ]
    ),
    "roster": T.StructType(
        [
            T.StructField("subject_id", T.StringType()),
            T.StructField("grade", T.DoubleType()),
        ]
    ),
    "outcomes": T.StructType(
        [
            T.StructField("subject_id", T.StringType()),
            T.StructField("assignment_id", T.LongType()),
            T.StructField("problem_id", T.LongType()),
            T.StructField("attempts", T.LongType()),
            T.StructField("correct_eventually", T.BooleanType()),
            T.StructField("label", T.BooleanType()),
            T.StructField("phase", T.StringType()),
        ]
    ),
    "code_states": T.StructType(
        [
            T.StructField("code_state_id", T.StringType()),
            T.StructField("code", T.StringType()),
        ]
    ),
    "problems": T.StructType(
        [
            T.StructField("problem_id", T.LongType()),
            T.StructField("assignment_id", T.LongType()),
            T.StructField("requirement", T.StringType()),
        ]
        + [T.StructField(flag, T.IntegerType()) for flag in CONCEPT_FLAGS]
    ),
    "dataset_metadata": T.StructType(
        [
            T.StructField("property", T.StringType()),
            T.StructField("value", T.StringType()),
        ]
    ),
}

TABLE_NAMES = list(SCHEMAS)

# Header names of the course's CSV export (ProgSnap2-style) mapped to our column names.
CSV_COLUMN_NAMES = {
    "SubjectID": "subject_id",
    "AssignmentID": "assignment_id",
    "ProblemID": "problem_id",
    "CodeStateID": "code_state_id",
    "EventType": "event_type",
    "Score": "score",
    "ServerTimestamp": "server_timestamp",
    "ServerTimezone": "server_timezone",
    "Compile.Result": "compile_result",
    "X-Grade": "grade",
    "Attempts": "attempts",
    "CorrectEventually": "correct_eventually",
    "Label": "label",
    "Requirement": "requirement",
    "Code": "code",
    "Property": "property",
    "Value": "value",
    "EventID": "event_id",
}

# Concept flag headers of the exported problem catalogue, in catalogue order.
CSV_CONCEPT_NAMES = {
    "If/Else": "if_else",
    "NestedIf": "nested_if",
    "While": "while_loop",
    "For": "for_loop",
    "NestedFor": "nested_for",
    "Math+-*/": "math_arith",
    "Math%": "math_mod",
    "LogicAndNotOr": "logic_and_not_or",
    "LogicCompareNum": "logic_compare_num",
    "LogicBoolean": "logic_boolean",
    "StringFormat": "string_format",
    "StringConcat": "string_concat",
    "StringIndex": "string_index",
    "StringLen": "string_len",
    "StringEqual": "string_equal",
    "CharEqual": "char_equal",
    "ArrayIndex": "array_index",
    "DefFunction": "def_function",
}
