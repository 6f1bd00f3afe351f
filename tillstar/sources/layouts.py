"""Table and column name mappings from the shop model to source databases and their SQL queries."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.shop import SHOP_STAR, STAR_VIEW
from tillstar.schema import SCHEMAS, check_columns
from tillstar.sources.jdbc import Database


@dataclass(frozen=True)
class SourceTable:
    """A source table's name and a model-to-source mapping of the column names that differ."""

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)

    def with_model_names(self, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(
            {source: model for model, source in self.columns.items()}
        )

    def with_source_names(self, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(dict(self.columns))


Layout = Mapping[str, SourceTable]

ENGLISH_LAYOUT: Layout = {name: SourceTable(name) for name in SHOP_STAR.tables}

# Table and column names of the shop's Slovenian operational schema and of its analysis view.
SLOVENIAN_LAYOUT: Layout = {
    "fact_sales": SourceTable(
        "tabela_dejstev",
        {
            "fact_id": "id",
            "date_id": "tk_id_datum",
            "location_id": "tk_id_lokacija",
            "customer_id": "tk_id_kupec",
            "product_id": "tk_id_izdelek",
            "discount_id": "tk_id_popust",
            "socio_id": "tk_id_socioekonomski_profil",
            "demo_id": "tk_id_demografija",
            "quantity": "kolicinaIzdelkov",
            "revenue": "skupniPrihodek",
            "spend_per_txn": "povprecnoPorabljenoNaTransakcijo",
            "views_before_purchase": "PoglediPredNakupom",
            "discount_amount": "znesekPopusta",
            "visits": "obiskiNaUporabnika",
            "txns_by_membership": "steviloTransakcijPoClanstvu",
            "customers_by_demo": "steviloKupcevPoDemografiji",
            "return_rate": "stopnjaVracil",
        },
    ),
    "dim_date": SourceTable(
        "Cas",
        {
            "date_id": "idDatum",
            "full_date": "PolniDatum",
            "day_of_week": "DanVTednu",
            "week": "Teden",
            "month": "Mesec",
            "year": "Leto",
        },
    ),
    "dim_location": SourceTable(
        "Lokacija", {"location_id": "idLokacija", "country": "Drzava", "city": "Mesto"}
    ),
    "dim_customer": SourceTable(
        "Kupec",
        {
            "customer_id": "idKupec",
            "customer_status": "novAliVracajoc",
            "customer_txn_count": "steviloTransakcij",
        },
    ),
    "dim_product": SourceTable(
        "Izdelek",
        {
            "product_id": "idIzdelek",
            "product_code": "Koda",
            "product_name": "NazivIzdelka",
            "category": "Kategorija",
            "product_price": "Cena",
        },
    ),
    "dim_discount": SourceTable(
        "Popust", {"discount_id": "idPopust", "discount_used": "popustUporabljen"}
    ),
    "dim_socio": SourceTable(
        "SocioekonomskiProfil",
        {
            "socio_id": "idSocioekonomskiProfil",
            "education": "izobrazbenaRaven",
            "employment_status": "zaposlitveniStatus",
        },
    ),
    "dim_demo": SourceTable(
        "Demografija",
        {"demo_id": "idDemografija", "gender": "spol", "age_group": "starostnaSkupina"},
    ),
    STAR_VIEW: SourceTable(
        STAR_VIEW,
        {
            "customer_id": "kupec_id",
            "full_date": "datum",
            "day_of_week": "dan_v_tednu",
            "week": "teden",
            "month": "mesec",
            "year": "leto",
            "country": "drzava",
            "city": "mesto",
            "customer_status": "kupec_status",
            "customer_txn_count": "steviloTransakcijKupec",
            "product_code": "izdelek_koda",
            "product_name": "izdelek_naziv",
            "category": "kategorija",
            "product_price": "cena_izdelek",
            "discount_used": "popust_uporabljen",
            "education": "izobrazba",
            "employment_status": "zaposlitveni_status",
            "gender": "spol",
            "age_group": "starostna_skupina",
            "quantity": "kolicina_izdelkov",
            "revenue": "skupni_prihodek",
            "spend_per_txn": "povprecno_na_transakcijo",
            "views_before_purchase": "pogledi_pred_nakupom",
            "discount_amount": "znesek_popusta",
            "visits": "obiski_na_uporabnika",
            "txns_by_membership": "steviloTransakcijPoClanstvu",
            "customers_by_demo": "steviloKupcevPoDemografiji",
            "return_rate": "stopnja_vracil",
        },
    ),
}

LAYOUTS = {"english": ENGLISH_LAYOUT, "slovenian": SLOVENIAN_LAYOUT}


def read_shop(
    spark: SparkSession, database: Database, layout: Layout = ENGLISH_LAYOUT
) -> dict[str, DataFrame]:
    """Read each shop table from ``database``, partitioned by id range and mapped to model names."""
    tables = {}
    for name in SHOP_STAR.tables:
        source, key = layout[name], SCHEMAS[name].names[0]
        df = database.read_table(
            spark, source.name, split_by=source.columns.get(key, key)
        )
        tables[name] = check_columns(name, source.with_model_names(df))
    return tables
