"""The response contract, playbook search and personal-data masking."""

import hashlib

from pyspark.sql import functions as F

from fraudlane.functions.contract import check_response
from fraudlane.functions.pii import mask_email, mask_phone, name_token
from fraudlane.operators.responses import decision_contract_check
from fraudlane.operators.search import playbook_search

# Responses below are made up for the test.
GOOD = ('{"decision": "AUTO_BLOCK", "confidence": 92, "pattern_matched": "P-001", '
        '"justification": "burst of small charges", "tools_used": ["a", "b"]}')


def test_contract_checks_in_order():
    assert check_response(None)[0] == "NULL_RESPONSE"
    assert check_response("```json\n" + GOOD + "\n```")[0] == "NOT_JSON"
    assert check_response("Here it is: " + GOOD)[0] == "NOT_JSON"
    assert check_response(GOOD + " trailing")[0] == "NOT_JSON"
    assert check_response(GOOD[:40])[0] == "NOT_JSON"
    assert check_response('[1, 2]')[0] == "NOT_JSON"
    assert check_response(GOOD.replace('"tools_used"', '"tools"'))[0] == "WRONG_KEYS"
    assert check_response(GOOD[:-1] + ', "extra": 1}')[0] == "WRONG_KEYS"
    assert check_response(GOOD.replace("AUTO_BLOCK", "auto_block"))[0] == "BAD_DECISION"
    assert check_response(GOOD.replace("92", '"92"'))[0] == "BAD_CONFIDENCE"
    assert check_response(GOOD.replace("92", "92.0"))[0] == "BAD_CONFIDENCE"
    assert check_response(GOOD.replace("92", "0.92"))[0] == "BAD_CONFIDENCE"
    assert check_response(GOOD.replace("92", "120"))[0] == "BAD_CONFIDENCE"
    assert check_response(GOOD.replace("92", "true"))[0] == "BAD_CONFIDENCE"
    assert check_response(GOOD.replace("P-001", "P-009"))[0] == "BAD_PATTERN"
    assert check_response(GOOD.replace("burst of small charges", "x" * 1501))[0] == "LONG_JUSTIFICATION"
    assert check_response(GOOD.replace('["a", "b"]', '["a", "a"]'))[0] == "BAD_TOOLS"
    assert check_response(GOOD.replace("92", "85"))[0] == "LOW_CONFIDENCE_BLOCK"
    assert check_response("  " + GOOD + "\n") == (None, "AUTO_BLOCK", 92, ["a", "b"])


def test_contract_check_job(spark):
    rows = [(1, "T1", GOOD), (2, "T2", None), (3, "T3", "not json")]
    df = spark.createDataFrame(rows, "response_id bigint, transaction_id string, raw_response string")
    out = {r["response_id"]: r for r in decision_contract_check(df).collect()}
    assert out[1]["is_valid"] and out[1]["confidence"] == 92
    assert out[2]["reject_reason"] == "NULL_RESPONSE" and out[2]["decision"] is None
    assert out[3]["reject_reason"] == "NOT_JSON"


def test_playbook_search_tf_idf(spark):
    docs = spark.createDataFrame(
        [("D1", "Micro charges", "micro micro device"), ("D2", "Travel", "hotel airline"),
         ("D3", "Other", "nothing here")], "doc_id string, title string, body string")
    queries = spark.createDataFrame([("q", "Micro device")], "query_id string, text string")
    out = playbook_search(docs, queries).collect()
    assert [r["doc_id"] for r in out] == ["D1"]
    import math
    assert abs(out[0]["score"] - (3 * math.log(3) + 1 * math.log(3))) < 1e-9


def test_masks(spark):
    # Personal data below is made up for the test.
    df = spark.createDataFrame([("  Ana Núñez ", "Ana.N@Mail.Example", "+1 (555) 123-4567"),
                                (None, "no-at-sign", "12"), ("x", "@Host.Example", None)],
                               "name string, email string, phone string")
    out = df.select(name_token(F.col("name")).alias("t"), mask_email(F.col("email")).alias("e"),
                    mask_phone(F.col("phone")).alias("p")).collect()
    assert out[0]["t"] == hashlib.sha256("ana núñez".encode()).hexdigest()
    assert out[0]["e"] == "A***@mail.example" and out[0]["p"] == "+X (XXX) XXX-4567"
    assert out[1]["t"] is None and out[1]["e"] == "***" and out[1]["p"] == "12"
    assert out[2]["e"] == "***@host.example" and out[2]["p"] is None
