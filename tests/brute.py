"""Brute-force Python versions of the configuration jobs, written from the
rules they implement, for cross-checking the Spark jobs."""
import json, re
import pyarrow.parquet as pq

GOAL_KEYS = {"revenue_goal": "meta_receita_paga", "orders_goal": "meta_pedidos",
             "conversion_rate_goal": "meta_taxa_conversao", "roas_goal": "meta_roas",
             "new_customers_goal": "meta_novos_clientes"}

def load(b, t): return pq.read_table(f"{b}/{t}.parquet").to_pylist()

def obj(text):
    try:
        d = json.loads(text)
    except Exception:
        return None
    return d if isinstance(d, dict) else None

def isnum(x): return isinstance(x, (int, float)) and not isinstance(x, bool)

def upsert(b):
    docs = {r["username"]: dict(r) for r in load(b, "goal_docs")}
    reqs = sorted(load(b, "admin_requests"), key=lambda r: (r["requested_at"], r["request_id"]))
    for r in reqs:
        if r["route"] != "save_monthly_goal": continue
        body = obj(r["body"])
        if body is None or not isinstance(body.get("month"), str) or not isinstance(body.get("goal_type"), str) or not isnum(body.get("goal_value")) or "goal_value" not in body:
            continue
        t = r["tenant"]
        row = docs.get(t)
        if row is None:
            row = {"username": t, "goals": None, "created_at": r["requested_at"], "updated_at": r["requested_at"]}
            docs[t] = row
        d = obj(row["goals"]) or {}
        mm = d.get("metas_mensais") if isinstance(d.get("metas_mensais"), dict) else {}
        e = mm.get(body["month"]) if isinstance(mm.get(body["month"]), dict) else {}
        e[GOAL_KEYS.get(body["goal_type"], body["goal_type"])] = body["goal_value"]
        mm[body["month"]] = e; d["metas_mensais"] = mm
        md = d.get("metadata") if isinstance(d.get("metadata"), dict) else {}
        mg = md.get("monthly_goals") if isinstance(md.get("monthly_goals"), dict) else {}
        mg[body["month"]] = {"goal_type": body["goal_type"], "goal_value": body["goal_value"],
                             "updated_at": r["requested_at"].astimezone(__import__("datetime").timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")}
        md["monthly_goals"] = mg; d["metadata"] = md
        row["goals"] = json.dumps(d); row["updated_at"] = r["requested_at"]
    return docs

def delete(b):
    docs = {r["username"]: dict(r) for r in load(b, "goal_docs")}
    reqs = sorted(load(b, "admin_requests"), key=lambda r: (r["requested_at"], r["request_id"]))
    report = {}
    for r in reqs:
        if r["route"] != "delete_goal": continue
        body = obj(r["body"])
        if body is None or not isinstance(body.get("month"), str) or not isinstance(body.get("goal_type"), str):
            continue
        row = docs.get(r["tenant"])
        if row is None: report[r["request_id"]] = None; continue
        d = obj(row["goals"])
        if d is None: report[r["request_id"]] = None; continue
        k = GOAL_KEYS.get(body["goal_type"], body["goal_type"]); m = body["month"]
        mm = d.get("metas_mensais")
        e = mm.get(m) if isinstance(mm, dict) else None
        if not isinstance(e, dict) or k not in e:
            report[r["request_id"]] = None; continue
        report[r["request_id"]] = e.pop(k)
        if not e: mm.pop(m)
        if not mm: d.pop("metas_mensais")
        md = d.get("metadata")
        if isinstance(md, dict):
            mg = md.get("monthly_goals")
            if isinstance(mg, dict):
                mg.pop(m, None)
                if not mg: md.pop("monthly_goals")
            if not md: d.pop("metadata")
        row["goals"] = json.dumps(d); row["updated_at"] = r["requested_at"]
    return docs, report

def cat_insert(b):
    rows = [dict(r) for r in load(b, "traffic_rules")]
    have = {(r["tablename"], r["category_name"]) for r in rows}
    reqs = sorted(load(b, "admin_requests"), key=lambda r: (r["requested_at"], r["request_id"]))
    for r in reqs:
        if r["route"] != "create_traffic_category": continue
        body = obj(r["body"])
        if body is None or not isinstance(body.get("category_name"), str) or body["category_name"] == "": continue
        key = (r["tenant"], body["category_name"])
        if key in have: continue
        have.add(key)
        desc = body.get("description")
        rows.append({"tablename": r["tenant"], "category_name": body["category_name"],
                     "description": None if desc is None else (desc if isinstance(desc, str) else json.dumps(desc)),
                     "rules": None if body.get("rules") is None else json.dumps(body["rules"]),
                     "created_at": r["requested_at"]})
    return rows

def cat_list(b):
    out = []
    for r in load(b, "traffic_rules"):
        d = obj(r["rules"]) if r["rules"] is not None else None
        rt = d.get("type") if d is not None and isinstance(d.get("type"), str) else None
        rules = d.get("rules") if d is not None and isinstance(d.get("rules"), dict) else {}
        rules = {k: (v if isinstance(v, str) else json.dumps(v)) for k, v in rules.items()}
        out.append((r["tablename"], r["category_name"], r["description"], rt, rules, r["created_at"]))
    return out

def assign(b):
    cats = {}
    for r in load(b, "traffic_rules"):
        d = obj(r["rules"]) if r["rules"] is not None else None
        if d is None or d.get("type") != "regex" or not isinstance(d.get("rules"), dict) or not d["rules"]: continue
        cats.setdefault(r["tablename"], []).append((r["category_name"], d["rules"]))
    out = {}
    for e in load(b, "site_events"):
        if e["event_id"] in out: continue
        pl = e["page_location"]
        fields = {"origem": e["source"], "midia": e["medium"], "campaign": e["campaign"], "page_location": pl,
                  "parametros_url": pl.split("?", 1)[1] if pl is not None and "?" in pl else None, "cupom": e["discount_code"]}
        best = None
        for name, rules in sorted(cats.get(e["tenant"], []), key=lambda x: x[0]):
            ok = True
            for f, p in rules.items():
                v = fields.get(f) if f in fields else None
                if f not in fields or v is None or not isinstance(p, str) or re.search(p, v) is None:
                    ok = False; break
            if ok: best = name; break
        out[e["event_id"]] = (e["tenant"], best)
    return out
